-- Needs checked, and unrunnable (check_name, status) for the checks whose column is missing.
WITH counts AS (
    SELECT feature_date, check_name, count(*) FILTER (is_broken) AS broken, count(is_broken) AS seen
    FROM ${checked_rows} GROUP BY ALL
),
results AS (
    SELECT feature_date, check_name, coalesce(u.status, if(broken = 0, 'PASS', 'FAIL')) AS status,
           if(u.status IS NULL, broken, NULL) AS unexpected_count,
           100 * unexpected_count / greatest(seen, 1) AS unexpected_percent
    FROM counts LEFT JOIN unrunnable u USING (check_name)
)
SELECT *, (count(*) FILTER (status = 'PASS') OVER night)::INT AS checks_passed,
       (count(*) FILTER (status <> 'SKIP') OVER night)::INT AS checks_total,
       checks_passed = checks_total AS suite_passed
FROM results
WINDOW night AS (PARTITION BY feature_date)
