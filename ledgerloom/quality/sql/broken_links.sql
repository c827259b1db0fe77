WITH checked (rule_name, id, is_sound) AS (
    SELECT 'account_member', account_id, member_id IN (SELECT member_id FROM members) FROM accounts
    UNION ALL
    SELECT 'txn_member', transaction_id, member_id IN (SELECT member_id FROM members) FROM txns
    UNION ALL
    SELECT 'txn_account', transaction_id, account_id IN (SELECT account_id FROM accounts) FROM txns
    UNION ALL
    SELECT 'txn_owner', transaction_id, t.member_id = a.member_id
    FROM txns t JOIN accounts a USING (account_id)
    WHERE t.member_id IS NOT NULL AND a.member_id IS NOT NULL
    UNION ALL
    SELECT 'reversal_target', transaction_id,
           reversal_transaction_id IN (SELECT transaction_id FROM txns)
    FROM txns WHERE reversal_transaction_id IS NOT NULL
    UNION ALL
    SELECT 'transfer_account', transaction_id,
           related_account_id IN (SELECT account_id FROM accounts)
    FROM txns WHERE is_internal_transfer
)
SELECT rule_name, count(id) AS checked_count,
       count(id) FILTER (is_sound IS NOT TRUE) AS broken_count,
       min(id) FILTER (is_sound IS NOT TRUE) AS first_broken_id
FROM (SELECT unnest(['account_member', 'txn_member', 'txn_account', 'txn_owner',
                     'reversal_target', 'transfer_account']) AS rule_name)
LEFT JOIN checked USING (rule_name)
GROUP BY ALL
