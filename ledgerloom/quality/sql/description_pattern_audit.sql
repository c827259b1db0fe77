WITH terms (pattern_name, term_number, term) AS (VALUES
    ('direct_deposit', 1, 'PAYROLL'), ('direct_deposit', 2, 'DIRECT\s+DEP'),
    ('direct_deposit', 3, 'DIR\s*DEP'), ('direct_deposit', 4, 'ACH\s+CREDIT'),
    ('nsf', 1, 'NSF'), ('nsf', 2, 'NON.SUFFICIENT'),
    ('nsf', 3, 'INSUFFICIENT\s+FUNDS'), ('nsf', 4, 'OVERDRAFT\s+FEE')
),
matches AS (
    SELECT pattern_name, term_number, transaction_id, member_id, description,
           count(*) OVER (PARTITION BY pattern_name, transaction_id) AS terms_matched,
           count(*) OVER (PARTITION BY pattern_name, term_number, description) AS frequency
    FROM ${labelled_transactions} JOIN terms ON regexp_matches(spaced, term, 'i')
    WHERE transaction_id IN (SELECT transaction_id FROM ${transactions_180d})
)
SELECT pattern_name, term_number, count(transaction_id) AS match_count,
       count(DISTINCT member_id) AS member_count, count(*) FILTER (terms_matched = 1) AS sole_count,
       first(description ORDER BY frequency DESC, description) AS top_description
FROM terms LEFT JOIN matches USING (pattern_name, term_number)
GROUP BY ALL
