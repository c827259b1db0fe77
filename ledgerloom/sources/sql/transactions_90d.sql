SELECT * FROM ${transactions_180d} WHERE transaction_date >= TIMESTAMP '2023-11-02 00:00:00'
