WITH texts AS (
    SELECT membership_open_date AS raw FROM member_pulls
    UNION SELECT current_balance FROM account_pulls
),
runs AS (
    SELECT DISTINCT pulled_at::DATE + INTERVAL 2 HOUR AS as_of, as_of AS sees_until
    FROM member_pulls
),
run_members AS (
    SELECT pulled_at::DATE + INTERVAL 2 HOUR AS as_of, row_id, member_id,
           instant AS membership_open_date
    FROM member_pulls p LEFT JOIN ${typed_texts} ON raw = p.membership_open_date
),
run_accounts AS (
    SELECT pulled_at::DATE + INTERVAL 2 HOUR AS as_of, account_id, member_id, account_type_code,
           money AS current_balance
    FROM account_pulls p LEFT JOIN ${typed_texts} ON raw = p.current_balance
),
unfilled AS ${unfilled_features}
SELECT * FROM ${filled_features}
