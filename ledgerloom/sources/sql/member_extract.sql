SELECT * EXCLUDE (is_test_account), '2024-01-31T02:00:00.000000+00:00' AS pulled_at
FROM members
WHERE membership_status = 'A' AND NOT is_test_account
