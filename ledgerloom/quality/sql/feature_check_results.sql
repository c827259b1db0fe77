WITH checked AS (SELECT *, NULL::DOUBLE AS churn_score FROM ${member_features}),
unrunnable AS (SELECT 'churn_score_range' AS check_name, 'SKIP' AS status)
SELECT * EXCLUDE (feature_date) FROM ${check_results}
