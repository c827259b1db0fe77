WITH entries AS (
    SELECT *, running_balance <> lag(running_balance) OVER ledger + amount AS is_break,
           row_number() OVER ledger AS place
    FROM txns
    WHERE transaction_date IS NOT NULL
    WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
)
SELECT account_id, count(place) AS txn_count, count(*) FILTER (is_break) AS break_count,
       first(transaction_id ORDER BY place) FILTER (is_break) AS first_break_id,
       any_value(running_balance ORDER BY place DESC) AS ledger_balance,
       current_balance - ledger_balance AS difference
FROM accounts LEFT JOIN entries USING (account_id)
GROUP BY account_id, current_balance
