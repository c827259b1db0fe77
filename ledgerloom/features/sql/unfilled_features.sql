-- Needs runs (as_of, sees_until), and run_members and run_accounts, whose rows each have an as_of.
WITH ledger AS (
    SELECT as_of, t.*, transaction_date >= as_of::DATE - 90 AS in_90_days
    FROM runs
    JOIN ${labelled_transactions} t ON transaction_date BETWEEN as_of::DATE - 180 AND sees_until
    WHERE NOT is_reversed AND member_id IN ${real_member_ids}
),
openings AS (
    SELECT as_of, account_id,
           any_value(running_balance ORDER BY transaction_date, transaction_id)
           - any_value(amount ORDER BY transaction_date, transaction_id) AS opening
    FROM ledger WHERE in_90_days GROUP BY ALL
),
held AS (
    SELECT as_of, member_id, count(DISTINCT account_type_code) AS product_count,
           coalesce(sum(current_balance), 0)
           - coalesce(sum(coalesce(opening, current_balance)), 0) AS trend
    FROM run_accounts LEFT JOIN openings USING (as_of, account_id) GROUP BY ALL
),
deposits AS (
    SELECT DISTINCT as_of, member_id, true AS has_direct_deposit
    FROM ledger WHERE in_90_days AND is_direct_deposit
),
shortfalls AS (
    SELECT as_of, member_id, count(*) AS nsf_count_6m FROM ledger WHERE is_nsf GROUP BY ALL
),
swipes AS (
    SELECT as_of, member_id,
           sum(if(transaction_date >= as_of - INTERVAL 30 DAY, 1, -1))::BIGINT AS debit_swipe_delta
    FROM ledger WHERE is_debit_swipe AND transaction_date >= as_of - INTERVAL 60 DAY GROUP BY ALL
),
visits AS (
    SELECT as_of, member_id, count(*) AS login_freq_90d
    FROM runs JOIN logins ON login_date BETWEEN as_of - INTERVAL 90 DAY AND sees_until GROUP BY ALL
)
SELECT run_members.* EXCLUDE (as_of, membership_open_date),
       round(floor((epoch_us(as_of) - epoch_us(membership_open_date)) / 86400e6) / 365.25, 4)
           AS tenure_years,
       product_count, has_direct_deposit, login_freq_90d, trend::DOUBLE AS avg_balance_trend,
       nsf_count_6m, debit_swipe_delta,
       strftime(as_of, '%Y-%m-%d') AS feature_date,
       strftime(as_of, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS pulled_at
FROM run_members
LEFT JOIN held USING (as_of, member_id)
LEFT JOIN deposits USING (as_of, member_id)
LEFT JOIN shortfalls USING (as_of, member_id)
LEFT JOIN swipes USING (as_of, member_id)
LEFT JOIN visits USING (as_of, member_id)
