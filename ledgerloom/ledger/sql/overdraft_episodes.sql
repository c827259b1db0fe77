WITH entries AS (
    SELECT *, row_number() OVER ledger AS place, lead(transaction_date) OVER ledger AS next_date
    FROM ${labelled_transactions}
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND running_balance IS NOT NULL
    WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
),
overdrawn AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS island
    FROM entries WHERE running_balance < 0
)
SELECT account_id, first(transaction_id ORDER BY place) AS first_transaction_id,
       min(transaction_date) AS started_at, last(next_date ORDER BY place) AS recovered_at,
       count(*) AS txn_count, min(running_balance) AS lowest_balance,
       count(*) FILTER (is_nsf_whole_word AND NOT is_reversed) AS nsf_count
FROM overdrawn
GROUP BY account_id, island
