WITH texts AS (
    SELECT DISTINCT unnest([transaction_date, posted_date, created_date, amount, running_balance,
                            is_reversed, is_internal_transfer]) AS raw
    FROM txn_feed
),
typed AS ${typed_texts}
SELECT f.* REPLACE (
           effective.instant AS transaction_date,
           (SELECT instant FROM typed WHERE raw = f.posted_date) AS posted_date,
           (SELECT instant FROM typed WHERE raw = f.created_date) AS created_date,
           moved.money AS amount,
           (SELECT money FROM typed WHERE raw = f.running_balance) AS running_balance,
           (SELECT flag FROM typed WHERE raw = f.is_reversed) AS is_reversed,
           (SELECT flag FROM typed WHERE raw = f.is_internal_transfer) AS is_internal_transfer
       ),
       f AS original,
       CASE WHEN transaction_id IS NULL THEN 'no_id'
            WHEN f.transaction_date IS NOT NULL AND effective.instant IS NULL THEN 'bad_date'
            WHEN f.amount IS NOT NULL AND moved.money IS NULL THEN 'bad_amount'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM txn_feed) f
LEFT JOIN typed effective ON effective.raw = f.transaction_date
LEFT JOIN typed moved ON moved.raw = f.amount
