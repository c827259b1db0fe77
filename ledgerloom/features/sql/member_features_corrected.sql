WITH true_events AS (
    SELECT member_id, count(*) AS events
    FROM ${labelled_transactions}
    WHERE is_nsf_whole_word AND NOT is_reversed AND transaction_date >= DATE '2023-08-04'
    GROUP BY ALL
),
unfilled AS (
    SELECT tonight.* REPLACE (
        coalesce(product_count, 0) AS product_count,
        coalesce(login_freq_90d, 0) AS login_freq_90d,
        coalesce(events, 0) AS nsf_count_6m,
        coalesce(debit_swipe_delta, 0) AS debit_swipe_delta
    )
    FROM ${unfilled_tonight} tonight LEFT JOIN true_events USING (member_id)
)
SELECT * FROM ${filled_features}
