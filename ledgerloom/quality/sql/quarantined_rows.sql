WITH checked AS (SELECT *, NULL::DOUBLE AS churn_score FROM ${archived_snapshots})
SELECT row_id, check_name, feature_date, member_id, bad_value FROM ${checked_rows} WHERE is_broken
