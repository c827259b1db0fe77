SELECT member_id, tenure_years FROM ${unfilled_tonight}
