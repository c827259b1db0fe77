SELECT change_id, transaction_id, member_id, transaction_date, amount, pulled_at, outcome
FROM ${typed_changes}
