WITH numbers AS (
    SELECT is_new, member_id,
           COLUMNS(* EXCLUDE (is_new, member_id, feature_date, pulled_at))::DOUBLE
    FROM (
        SELECT false AS is_new, * FROM ${member_features}
        UNION ALL
        SELECT true, * FROM ${member_features_corrected}
    )
),
pairs AS (
    SELECT feature, max(value) FILTER (NOT is_new) AS old, max(value) FILTER (is_new) AS new
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (is_new, member_id)))
    GROUP BY feature, member_id
)
SELECT feature, count(*) AS member_count,
       count(*) FILTER (old IS DISTINCT FROM new) AS changed_count,
       avg(old::TEXT::DECIMAL(28, 6)) AS old_mean, avg(new::TEXT::DECIMAL(28, 6)) AS new_mean,
       max(abs(new - old)) AS largest_change
FROM pairs GROUP BY feature
