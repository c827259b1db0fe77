SELECT account_id, member_id, current_balance,
       coalesce(opening, current_balance)::DECIMAL(16, 2) AS opening_balance,
       opening IS NOT NULL AS from_transactions
FROM ${account_extract}
LEFT JOIN (
    SELECT account_id,
           any_value(running_balance ORDER BY transaction_date, transaction_id)
           - any_value(amount ORDER BY transaction_date, transaction_id) AS opening
    FROM ${transactions_90d} GROUP BY ALL
) USING (account_id)
