SELECT member_id, nsf_count_6m FROM ${unfilled_tonight}
