WITH checked AS (SELECT *, NULL::DOUBLE AS churn_score FROM ${archived_snapshots}),
unrunnable AS (SELECT 'churn_score_range' AS check_name, 'SKIP' AS status)
SELECT * FROM ${check_results}
