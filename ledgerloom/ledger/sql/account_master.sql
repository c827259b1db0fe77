WITH texts AS (SELECT DISTINCT current_balance AS raw FROM account_pulls)
SELECT account_id, member_id, account_type_code, account_status, money AS current_balance,
       min(pulled_at::DATE) OVER (PARTITION BY account_id) AS first_seen,
       pulled_at::DATE AS last_seen,
       last_seen = (SELECT max(pulled_at::DATE) FROM account_pulls) AS is_current
FROM account_pulls p LEFT JOIN ${typed_texts} ON raw = p.current_balance
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY last_seen DESC, row_id DESC) = 1
