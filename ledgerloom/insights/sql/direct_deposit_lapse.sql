WITH gaps AS (
    SELECT member_id, day, day - lag(day) OVER (PARTITION BY member_id ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT member_id, transaction_date::DATE AS day
        FROM ${labelled_transactions}
        WHERE is_direct_deposit AND NOT is_reversed AND member_id IN ${active_member_ids}
          AND transaction_date <= TIMESTAMP '2024-01-31 02:00:00'
    )
)
SELECT member_id, count(*)::INT AS deposit_days, max(day) AS last_deposit_day,
       median(gap::DOUBLE) AS usual_gap_days, (DATE '2024-01-31' - max(day))::INT AS days_since,
       days_since > 2 * usual_gap_days AS lapsed
FROM gaps GROUP BY member_id HAVING count(*) >= 3
