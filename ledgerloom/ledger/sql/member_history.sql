WITH nights AS (
    SELECT night, row_number() OVER (ORDER BY night) AS number,
           lead(night) OVER (ORDER BY night) AS next_night
    FROM (SELECT DISTINCT pulled_at::DATE AS night FROM member_pulls)
),
seen AS (
    SELECT * FROM member_pulls JOIN nights ON night = pulled_at::DATE
    WHERE member_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY member_id, night)
),
islands AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY member_id, primary_branch_id, credit_score, address_line1 ORDER BY night
    ) AS island
    FROM seen
)
SELECT member_id, min(night) AS valid_from, last(next_night ORDER BY night) AS valid_to,
       primary_branch_id, credit_score, address_line1
FROM islands
GROUP BY member_id, primary_branch_id, credit_score, address_line1, island
