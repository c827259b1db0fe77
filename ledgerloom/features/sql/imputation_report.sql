WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (member_id, feature_date, pulled_at))::DOUBLE FROM ${unfilled_tonight}
)
SELECT feature, count(*) AS row_count, count(*) - count(value) AS null_count,
       CASE WHEN null_count = 0 THEN 'none'
            WHEN feature = 'has_direct_deposit' THEN 'false'
            WHEN count(value) = 0 THEN 'left_null'
            ELSE 'median' END AS action,
       CASE WHEN action = 'median' THEN median(value) END AS fill_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
