WITH marked AS (
    SELECT *, coalesce(login_date > lag(login_date) OVER visits + INTERVAL 30 MINUTE, true) AS opens
    FROM logins WHERE member_id IS NOT NULL AND login_date IS NOT NULL
    WINDOW visits AS (PARTITION BY member_id ORDER BY login_date)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY login_date) AS visit FROM marked
)
SELECT member_id, min(login_date) AS session_start, max(login_date) AS session_end,
       count(*) AS login_count
FROM numbered GROUP BY member_id, visit
