SELECT transaction_id, t.member_id, feature_date,
       s.* EXCLUDE (row_id, member_id, feature_date, pulled_at)
FROM txns t
LEFT JOIN ${archived_snapshots} s
  ON s.member_id = t.member_id AND feature_date::DATE + INTERVAL 2 HOUR <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feature_date DESC, row_id DESC) = 1
