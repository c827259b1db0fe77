SELECT transaction_date::DATE AS txn_day, channel_code, count(*) AS txn_count,
       sum(greatest(amount, 0))::DECIMAL(25, 2) AS credit_total,
       sum(greatest(-amount, 0))::DECIMAL(25, 2) AS debit_total
FROM txns
WHERE NOT is_reversed AND transaction_date IS NOT NULL AND member_id IN ${real_member_ids}
GROUP BY ALL
