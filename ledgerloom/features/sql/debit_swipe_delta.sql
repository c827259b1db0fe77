SELECT member_id, debit_swipe_delta FROM ${unfilled_tonight}
