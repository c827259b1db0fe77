SELECT member_id FROM members WHERE membership_status = 'A' AND NOT is_test_account
