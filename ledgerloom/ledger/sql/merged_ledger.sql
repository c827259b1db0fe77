SELECT * FROM (
    SELECT *, NULL::BIGINT AS change_id FROM txns
    UNION ALL BY NAME
    SELECT * EXCLUDE (pulled_at, original, outcome) FROM ${typed_changes} WHERE outcome = 'accepted'
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST) = 1
