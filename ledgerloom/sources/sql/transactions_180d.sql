SELECT *, '2024-01-31T02:00:00.000000+00:00' AS pulled_at
FROM txns
WHERE transaction_date >= TIMESTAMP '2023-08-04 00:00:00'
  AND NOT is_reversed
  AND member_id IN ${real_member_ids}
