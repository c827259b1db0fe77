SELECT CASE grouping(primary_branch_id, member_type)
           WHEN 0 THEN 'branch_type' WHEN 1 THEN 'branch' ELSE 'all' END AS grain,
       primary_branch_id, member_type, count(*) AS member_count,
       count(*) FILTER (nsf_count_6m > 0) AS nsf_member_count,
       avg(has_direct_deposit::INT) AS direct_deposit_share,
       avg(product_count) AS mean_product_count,
       median(tenure_years) AS median_tenure_years,
       median(avg_balance_trend) AS median_balance_trend
FROM ${member_features_corrected} JOIN members USING (member_id)
GROUP BY ROLLUP (primary_branch_id, member_type)
HAVING count(*) > 0
