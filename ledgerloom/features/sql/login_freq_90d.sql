SELECT member_id, login_freq_90d FROM ${unfilled_tonight}
