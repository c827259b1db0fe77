SELECT transaction_id, member_id, count(*) OVER one_period AS swipes_30d,
       (sum(-amount) OVER one_period)::DECIMAL(25, 2) AS spend_30d,
       count(*) OVER two_periods - swipes_30d AS swipes_prior_30d,
       swipes_30d - swipes_prior_30d AS swipe_delta
FROM txns
WHERE NOT is_reversed AND amount < 0 AND channel_code = 'POS' AND transaction_date IS NOT NULL
  AND member_id IN ${real_member_ids}
WINDOW one_period AS (
           PARTITION BY member_id ORDER BY transaction_date RANGE INTERVAL 30 DAY PRECEDING),
       two_periods AS (
           PARTITION BY member_id ORDER BY transaction_date RANGE INTERVAL 60 DAY PRECEDING)
