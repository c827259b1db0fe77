WITH archived AS ${archived_snapshots},
newest AS (
    SELECT * FROM archived
    WHERE feature_date = (SELECT max(feature_date) FROM archived) AND member_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY member_id)
)
SELECT member_id,
       CASE WHEN o.member_id IS NULL THEN 'added'
            WHEN n.member_id IS NULL THEN 'removed'
            ELSE 'kept' END AS presence,
       n.product_count - o.product_count AS product_count_change,
       n.has_direct_deposit::INT - o.has_direct_deposit::INT AS has_direct_deposit_change,
       n.login_freq_90d - o.login_freq_90d AS login_freq_90d_change,
       n.avg_balance_trend - o.avg_balance_trend AS avg_balance_trend_change,
       n.nsf_count_6m - o.nsf_count_6m AS nsf_count_6m_change,
       n.debit_swipe_delta - o.debit_swipe_delta AS debit_swipe_delta_change
FROM newest o FULL JOIN ${member_features} n USING (member_id)
