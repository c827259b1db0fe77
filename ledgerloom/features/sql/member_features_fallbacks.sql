WITH recent_events AS (
    SELECT member_id, count(*) AS events
    FROM ${labelled_transactions}
    WHERE is_nsf AND NOT is_reversed AND transaction_date >= DATE '2023-11-02'
    GROUP BY ALL
),
unfilled AS (
    SELECT tonight.* REPLACE (NULL::BIGINT AS login_freq_90d, events AS nsf_count_6m)
    FROM ${unfilled_tonight} tonight LEFT JOIN recent_events USING (member_id)
)
SELECT * FROM ${filled_features}
