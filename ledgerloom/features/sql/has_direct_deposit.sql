SELECT member_id, has_direct_deposit FROM ${unfilled_tonight}
