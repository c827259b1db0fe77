WITH seen AS (
    SELECT member_id,
           (SELECT max(transaction_date) FROM txns t
            WHERE t.member_id = m.member_id AND transaction_date <= TIMESTAMP '2024-01-31 02:00:00'
              AND NOT is_reversed AND transaction_type_code IN ('DEP', 'WD', 'TRF', 'PMT')
           ) AS last_txn_at,
           (SELECT max(login_date) FROM logins l
            WHERE l.member_id = m.member_id AND login_date <= TIMESTAMP '2024-01-31 02:00:00'
           ) AS last_login_at
    FROM ${active_member_ids} m
)
SELECT *,
       date_sub('day', greatest(last_txn_at, last_login_at), TIMESTAMP '2024-01-31 02:00:00')::INT
           AS days_quiet,
       coalesce(days_quiet >= 90, true) AS is_quiet
FROM seen
