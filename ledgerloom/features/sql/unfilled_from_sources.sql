-- Needs runs (as_of, sees_until).
WITH run_members AS (
    SELECT unnest((SELECT list(as_of) FROM runs)) AS as_of, member_id, membership_open_date
    FROM ${member_extract}
),
run_accounts AS (
    SELECT unnest((SELECT list(as_of) FROM runs)) AS as_of, * FROM ${account_extract}
)
SELECT * FROM ${unfilled_features}
