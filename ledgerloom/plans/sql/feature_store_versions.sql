SELECT *, false AS is_latest FROM ${nightly_snapshot_series}
WHERE feature_date IN ('2024-01-29', '2024-01-30')
UNION ALL
SELECT *, true FROM ${member_features_corrected}
