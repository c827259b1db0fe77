SELECT change_id, amount, running_balance,
       (list_count([original.amount, original.running_balance])
        - list_count([amount, running_balance]))::INT AS unreadable_count
FROM ${typed_changes}
