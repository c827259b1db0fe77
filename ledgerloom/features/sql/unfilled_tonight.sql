WITH runs AS (SELECT TIMESTAMP '2024-01-31 02:00:00' AS as_of, TIMESTAMP 'infinity' AS sees_until)
SELECT * FROM ${unfilled_from_sources}
