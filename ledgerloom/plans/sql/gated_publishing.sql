WITH verdicts AS (
    SELECT feature_date, suite_passed,
           string_agg(check_name, ',' ORDER BY check_name) FILTER (status = 'FAIL') AS failed
    FROM ${history_check_results} GROUP BY ALL
)
SELECT feature_date, row_count, coalesce(failed, '') AS failed_checks,
       if(suite_passed, row_count, 0) AS stored_rows,
       feature_date IS NOT DISTINCT FROM (SELECT max(feature_date) FROM verdicts WHERE suite_passed)
           AS is_latest
FROM verdicts
JOIN (SELECT feature_date, count(*) AS row_count FROM ${archived_snapshots} GROUP BY ALL)
USING (feature_date)
