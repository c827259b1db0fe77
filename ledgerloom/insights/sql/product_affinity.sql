WITH holdings AS (
    SELECT member_id, account_type_code AS code, count(*) OVER (PARTITION BY code) AS holders
    FROM ${account_extract}
    WHERE code IS NOT NULL AND member_id IN ${active_member_ids}
    GROUP BY member_id, code
)
SELECT held.code AS held_type, other.code AS other_type, count(*) AS both_count,
       both_count / held.holders AS confidence,
       confidence / other.holders * (SELECT count(DISTINCT member_id) FROM holdings) AS lift
FROM holdings held JOIN holdings other USING (member_id)
WHERE held.code <> other.code
GROUP BY held.code, other.code, held.holders, other.holders
