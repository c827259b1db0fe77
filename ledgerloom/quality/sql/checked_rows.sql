-- Needs checked, a feature table with a churn_score. is_broken is null where a check ignores a row.
WITH counted AS (
    SELECT *, nullif(count(member_id) OVER (PARTITION BY feature_date, member_id), 0) AS copies
    FROM checked
)
SELECT *,
       unnest(['member_id_not_null', 'member_id_unique', 'tenure_years_min',
               'product_count_range', 'churn_score_range']) AS check_name,
       unnest([member_id IS NULL, copies > 1, tenure_years < 0,
               product_count NOT BETWEEN 1 AND 15, churn_score NOT BETWEEN 0 AND 1]) AS is_broken,
       unnest([NULL, NULL, tenure_years, product_count, churn_score]) AS bad_value
FROM counted
