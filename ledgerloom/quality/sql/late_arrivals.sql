WITH timed AS (
    SELECT *,
           transaction_date::DATE + (transaction_date::TIME > TIME '02:00:00')::INT AS due_run,
           created_date::DATE + (created_date::TIME > TIME '02:00:00')::INT AS actual_run
    FROM txns WHERE transaction_date IS NOT NULL AND created_date IS NOT NULL
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start, channel_code,
       count(*) AS txn_count, count(*) FILTER (actual_run > due_run) AS late_count,
       greatest(max(actual_run - due_run), 0)::INT AS max_delay_days,
       count(*) FILTER (transaction_date < actual_run - 90) AS never_seen_count
FROM timed GROUP BY ALL
