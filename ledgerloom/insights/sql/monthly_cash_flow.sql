WITH flows AS (
    SELECT member_id, date_trunc('month', transaction_date)::DATE AS month_start, amount
    FROM txns
    WHERE NOT is_reversed AND is_internal_transfer IS NOT TRUE AND transaction_date IS NOT NULL
      AND amount IS NOT NULL AND member_id IN ${active_member_ids}
),
months AS (
    SELECT member_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM flows GROUP BY member_id
),
totals AS (
    SELECT member_id, month_start, count(amount) AS txn_count,
           sum(greatest(amount, 0))::DECIMAL(25, 2) AS inflow,
           sum(greatest(-amount, 0))::DECIMAL(25, 2) AS outflow,
           coalesce(sum(amount), 0)::DECIMAL(25, 2) AS net_flow
    FROM months LEFT JOIN flows USING (member_id, month_start) GROUP BY ALL
)
SELECT *, (net_flow - lag(net_flow) OVER by_month)::DECIMAL(25, 2) AS net_change
FROM totals
WINDOW by_month AS (PARTITION BY member_id ORDER BY month_start)
