WITH source_rows (source_table, member_id, money, own_outcome) AS (
    SELECT 'members', member_id, NULL, if(membership_status = 'A', 'extracted', 'status')
    FROM members
    UNION ALL
    SELECT 'accounts', member_id, coalesce(current_balance, 0),
           if(account_status IN ('O', 'D'), 'extracted', 'status')
    FROM accounts
    UNION ALL
    SELECT 'txns', member_id, coalesce(amount, 0),
           CASE WHEN is_reversed IS NOT FALSE THEN 'reversed'
                WHEN transaction_date >= DATE '2023-08-04' THEN 'extracted'
                ELSE 'outside_lookback' END
    FROM txns
)
SELECT source_table,
       CASE WHEN members.member_id IS NULL THEN 'no_member'
            WHEN is_test_account IS NOT FALSE THEN 'test_member'
            ELSE own_outcome END AS outcome,
       count(*) AS row_count, sum(money)::DECIMAL(25, 2) AS money_total
FROM source_rows LEFT JOIN members USING (member_id)
GROUP BY ALL
