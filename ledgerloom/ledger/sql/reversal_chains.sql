-- Walks down from the rows that pointers end at. What is never reached hangs on a cycle.
WITH RECURSIVE entries AS (SELECT * FROM txns WHERE reversal_transaction_id IS NOT NULL),
reached AS (
    SELECT transaction_id, reversal_transaction_id AS end_id, 1 AS depth
    FROM entries WHERE reversal_transaction_id NOT IN (SELECT transaction_id FROM entries)
    UNION ALL
    SELECT entries.transaction_id, end_id, depth + 1
    FROM entries JOIN reached ON reached.transaction_id = entries.reversal_transaction_id
),
families AS (
    SELECT end_id AS root_transaction_id,
           coalesce(sum(amount), 0)::DECIMAL(25, 2) AS net_amount,
           coalesce(sum(amount) FILTER (NOT is_reversed), 0)::DECIMAL(25, 2) AS unreversed_amount
    FROM (SELECT transaction_id, end_id FROM reached UNION SELECT end_id, end_id FROM reached)
    JOIN txns USING (transaction_id)
    WHERE end_id IN (SELECT transaction_id FROM txns)
    GROUP BY ALL
)
SELECT transaction_id,
       CASE WHEN end_id IS NULL THEN 'cycle'
            WHEN root_transaction_id IS NULL THEN 'dangling'
            ELSE 'rooted' END AS status,
       root_transaction_id, if(status = 'rooted', depth, NULL) AS depth,
       net_amount, unreversed_amount
FROM entries
LEFT JOIN reached USING (transaction_id)
LEFT JOIN families ON root_transaction_id = end_id
