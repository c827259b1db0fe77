WITH merged AS ${merged_ledger}
SELECT * FROM (
    WITH txns AS (SELECT * FROM merged),
    runs AS (SELECT TIMESTAMP '2024-02-07 02:00:00' AS as_of, TIMESTAMP 'infinity' AS sees_until)
    SELECT member_id, has_direct_deposit, nsf_count_6m, debit_swipe_delta
    FROM ${unfilled_from_sources}
)
