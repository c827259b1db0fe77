WITH shares AS (
    SELECT member_id, feature,
           if(value IS NULL, NULL, cume_dist() OVER (PARTITION BY feature ORDER BY value)) AS share
    FROM ${member_features_corrected}
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        tenure_years, product_count, login_freq_90d, avg_balance_trend, nsf_count_6m,
        debit_swipe_delta))
)
SELECT member_id,
       max(share) FILTER (feature = 'tenure_years') AS tenure_years_pct,
       max(share) FILTER (feature = 'product_count') AS product_count_pct,
       max(share) FILTER (feature = 'login_freq_90d') AS login_freq_90d_pct,
       max(share) FILTER (feature = 'avg_balance_trend') AS avg_balance_trend_pct,
       max(share) FILTER (feature = 'nsf_count_6m') AS nsf_count_6m_pct,
       max(share) FILTER (feature = 'debit_swipe_delta') AS debit_swipe_delta_pct
FROM shares GROUP BY ALL
