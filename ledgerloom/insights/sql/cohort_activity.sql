WITH member_months AS (
    SELECT member_id, membership_open_date,
           unnest(generate_series(DATE '2023-05-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS month
    FROM members WHERE NOT is_test_account
),
active AS (
    SELECT member_id, date_trunc('month', login_date) AS month FROM logins
    UNION
    SELECT member_id, date_trunc('month', transaction_date) FROM txns
    WHERE NOT is_reversed AND transaction_type_code IN ('DEP', 'WD', 'TRF', 'PMT')
)
SELECT year(membership_open_date)::INT AS cohort_year, month::DATE AS month_start,
       count(*) AS member_count, count(active.member_id) AS active_count,
       count(active.member_id) / count(*) AS active_share
FROM member_months LEFT JOIN active USING (member_id, month)
WHERE membership_open_date < month + INTERVAL 1 MONTH
GROUP BY ALL
