SELECT member_id, has_direct_deposit, login_freq_90d, nsf_count_6m, debit_swipe_delta
FROM ${unfilled_tonight}
