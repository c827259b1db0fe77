-- Needs unfilled.
SELECT * REPLACE (
    coalesce(tenure_years, median(tenure_years) OVER night) AS tenure_years,
    coalesce(product_count, median(product_count::DOUBLE) OVER night) AS product_count,
    coalesce(has_direct_deposit, false) AS has_direct_deposit,
    coalesce(login_freq_90d, median(login_freq_90d::DOUBLE) OVER night) AS login_freq_90d,
    coalesce(avg_balance_trend, median(avg_balance_trend) OVER night) AS avg_balance_trend,
    coalesce(nsf_count_6m, median(nsf_count_6m::DOUBLE) OVER night) AS nsf_count_6m,
    coalesce(debit_swipe_delta, median(debit_swipe_delta::DOUBLE) OVER night) AS debit_swipe_delta
)
FROM unfilled
WINDOW night AS (PARTITION BY feature_date)
