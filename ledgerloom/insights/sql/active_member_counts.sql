WITH happenings AS (
    SELECT 'login' AS activity, member_id, login_date::DATE AS day FROM logins
    UNION
    SELECT if(is_debit_swipe, 'swipe', 'direct_deposit'), member_id, transaction_date::DATE
    FROM ${labelled_transactions} WHERE NOT is_reversed AND (is_debit_swipe OR is_direct_deposit)
),
calendar AS (
    SELECT unnest(['login', 'swipe', 'direct_deposit']) AS activity,
           DATE '2023-11-02' + number::INT AS activity_day
    FROM range(90) days (number)
)
SELECT c.activity, activity_day,
       count(DISTINCT member_id) FILTER (day = activity_day) AS members_1d,
       count(DISTINCT member_id) FILTER (day > activity_day - 30) AS members_30d,
       count(DISTINCT member_id) AS members_90d
FROM calendar c
LEFT JOIN (SELECT * FROM happenings WHERE member_id IN ${real_member_ids}) h
  ON h.activity = c.activity AND day BETWEEN activity_day - 89 AND activity_day
GROUP BY ALL
