SELECT account_id, running_balance AS balance, transaction_date AS balance_at, transaction_id,
       count(*) OVER account AS txn_count, min(running_balance) OVER account AS lowest_balance
FROM txns
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND running_balance IS NOT NULL
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (account ORDER BY transaction_date DESC, transaction_id DESC) = 1
