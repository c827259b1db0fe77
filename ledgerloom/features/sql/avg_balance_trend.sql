SELECT member_id, avg_balance_trend FROM ${unfilled_tonight}
