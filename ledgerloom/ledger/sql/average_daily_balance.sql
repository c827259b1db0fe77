WITH days AS (
    SELECT account_id, member_id, opening_balance, DATE '2023-11-02' + unnest(range(90))::INT AS day
    FROM ${opening_balances}
),
closings AS (
    SELECT account_id, transaction_date::DATE AS day,
           last(running_balance ORDER BY transaction_date, transaction_id) AS closing
    FROM ${transactions_90d} WHERE running_balance IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT account_id, member_id, coalesce(closing, opening_balance) AS balance
    FROM days ASOF LEFT JOIN closings USING (account_id, day)
)
SELECT account_id, member_id, count(balance)::INT AS known_days,
       (count(*) FILTER (balance < 0))::INT AS negative_days,
       avg(balance) AS average_balance, min(balance) AS lowest_balance
FROM daily GROUP BY ALL
