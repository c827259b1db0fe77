WITH runs AS (
    SELECT TIMESTAMP '2024-01-25 02:00:00' + to_days(night::INT) AS as_of, as_of AS sees_until
    FROM range(7) nights (night)
),
unfilled AS ${unfilled_from_sources}
SELECT * FROM ${filled_features}
