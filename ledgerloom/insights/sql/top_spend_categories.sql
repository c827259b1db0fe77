WITH spending AS (
    SELECT member_id, merchant_category_code, count(*) AS swipe_count,
           sum(-amount)::DECIMAL(25, 2) AS spend,
           sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY member_id) AS spend_share
    FROM ${transactions_90d}
    WHERE amount < 0 AND channel_code = 'POS' AND member_id IN ${active_member_ids}
    GROUP BY member_id, merchant_category_code
)
SELECT member_id, (row_number() OVER by_spend)::INT AS spend_rank, * EXCLUDE (member_id)
FROM spending
WHERE merchant_category_code IS NOT NULL
WINDOW by_spend AS (PARTITION BY member_id ORDER BY spend DESC, merchant_category_code)
QUALIFY spend_rank <= 3
