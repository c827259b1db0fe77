SELECT member_id FROM members WHERE NOT is_test_account
