SELECT 'members' AS dataset, count(*) AS row_count, NULL::INT AS feature_columns
FROM ${member_extract}
UNION ALL SELECT 'accounts', count(*), NULL FROM ${account_extract}
UNION ALL SELECT 'transactions_90d', count(*), NULL FROM ${transactions_90d}
UNION ALL SELECT 'transactions_180d', count(*), NULL FROM ${transactions_180d}
UNION ALL SELECT 'features', count(*), 7 FROM ${member_features}
