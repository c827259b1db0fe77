WITH stacked AS (
    SELECT feature_date, feature, round(unrounded, 5) AS value
    FROM ${archived_snapshots}
    UNPIVOT INCLUDE NULLS (unrounded FOR feature IN (
        tenure_years, product_count, login_freq_90d, avg_balance_trend, nsf_count_6m,
        debit_swipe_delta))
),
baseline AS (SELECT min(feature_date) FROM stacked),
cuts AS (
    SELECT feature, list_distinct([ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)])
               AS points
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM stacked
          WHERE value IS NOT NULL AND feature_date = (FROM baseline) GROUP BY ALL)
),
binned AS (
    SELECT feature_date, feature, len([point FOR point IN points IF point < value]) AS own_bin,
           unnest(range(len(points) + 1)) AS bin
    FROM stacked JOIN cuts USING (feature) WHERE value IS NOT NULL
),
shares AS (
    SELECT feature_date, feature, bin, greatest(avg((own_bin = bin)::INT), 0.0001) AS share
    FROM binned GROUP BY ALL
),
indexes AS (
    SELECT p.feature_date, feature,
           sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
    FROM shares p JOIN shares q USING (feature, bin)
    WHERE q.feature_date = (FROM baseline) GROUP BY ALL
)
SELECT feature_date, feature, count(value) AS value_count, median(value) AS median_value,
       stability_index
FROM stacked LEFT JOIN indexes USING (feature_date, feature)
GROUP BY ALL
