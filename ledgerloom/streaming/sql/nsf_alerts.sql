WITH shortfalls AS (
    SELECT transaction_id, member_id, transaction_date
    FROM ${labelled_transactions}
    WHERE is_nsf_whole_word AND NOT is_reversed AND member_id IN ${active_member_ids}
)
SELECT own.*, count(*) AS events_7d
FROM shortfalls own
JOIN shortfalls other
  ON other.member_id = own.member_id AND other.transaction_date <= own.transaction_date
 AND other.transaction_date > own.transaction_date - INTERVAL 168 HOUR
GROUP BY ALL HAVING count(*) >= 3
