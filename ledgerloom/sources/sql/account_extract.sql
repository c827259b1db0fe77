SELECT *, '2024-01-31T02:00:00.000000+00:00' AS pulled_at
FROM accounts
WHERE account_status IN ('O', 'D') AND member_id IN ${real_member_ids}
