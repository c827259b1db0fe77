WITH transfers AS (
    SELECT *, coalesce(amount <> 0 AND transaction_date IS NOT NULL AND account_id IS NOT NULL
                       AND related_account_id IS NOT NULL, false) AS is_complete,
           row_number() OVER (
               PARTITION BY account_id, related_account_id, amount, transaction_date::DATE
               ORDER BY transaction_date, transaction_id) AS k
    FROM txns WHERE is_internal_transfer AND NOT is_reversed
)
SELECT own.transaction_id, own.amount,
       CASE WHEN NOT own.is_complete THEN 'incomplete'
            WHEN other.transaction_id IS NULL THEN 'unmatched'
            ELSE 'matched' END AS status,
       other.transaction_id AS counterpart_id
FROM transfers own
LEFT JOIN (SELECT * FROM transfers WHERE is_complete) other
  ON other.account_id = own.related_account_id AND other.related_account_id = own.account_id
 AND other.amount = -own.amount AND other.transaction_date::DATE = own.transaction_date::DATE
 AND other.k = own.k
