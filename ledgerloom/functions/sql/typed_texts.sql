-- Needs texts (raw), without repeats. Reads each as an instant, as money and as a flag.
WITH parts AS (
    SELECT raw, trim(raw, ' ') AS bare,
           regexp_extract(
               regexp_replace(bare, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2'),
               '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
               ['day', 'time', 'sign', 'hours', 'minutes']) AS iso,
           coalesce(60 * try_cast(iso['hours'] AS INT) + try_cast(iso['minutes'] AS INT), 0)
               AS shift
    FROM texts
)
SELECT raw,
       CASE WHEN iso['day'] >= '0001' AND shift <= 18 * 60
            THEN try_cast(trim(iso['day'] || ' ' || iso['time']) AS TIMESTAMP)
                 - to_minutes(if(iso['sign'] = '-', -shift, shift)) END AS instant,
       CASE WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL
            WHEN abs(try_cast(bare AS DOUBLE)) < 0.001 THEN 0
            ELSE try_cast(round(try_cast(bare AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2))
            END AS money,
       CASE WHEN lower(bare) IN ('true', '1') THEN true
            WHEN lower(bare) IN ('false', '0') THEN false END AS flag
FROM parts
