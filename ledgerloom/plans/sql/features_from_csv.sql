WITH saved AS (SELECT * REPLACE (nullif(account_type_code, '') AS account_type_code) FROM accounts)
SELECT * FROM (WITH accounts AS (SELECT * FROM saved) SELECT * FROM ${member_features})
