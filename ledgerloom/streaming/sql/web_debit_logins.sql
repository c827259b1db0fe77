SELECT transaction_id, member_id, transaction_date, amount,
       (SELECT max(login_date) FROM logins l
        WHERE l.member_id = t.member_id
          AND login_date BETWEEN transaction_date - INTERVAL 30 MINUTE AND transaction_date
       ) AS login_date
FROM txns t
WHERE channel_code = 'WEB' AND amount < 0 AND NOT is_reversed
  AND member_id IS NOT NULL AND transaction_date IS NOT NULL
