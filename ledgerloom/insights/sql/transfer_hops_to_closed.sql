WITH RECURSIVE owners AS (SELECT * FROM accounts WHERE member_id IN ${real_member_ids}),
sent AS (
    SELECT sender.member_id AS one, receiver.member_id AS other
    FROM txns
    JOIN owners sender ON sender.account_id = txns.account_id
    JOIN owners receiver ON receiver.account_id = txns.related_account_id
    WHERE is_internal_transfer AND NOT is_reversed AND amount < 0 AND one <> other
),
links AS (SELECT one, other FROM sent UNION SELECT other, one FROM sent),
nearest (member_id, hops, nearest_closed_id) USING KEY (member_id) AS (
    SELECT member_id, 0, member_id FROM members
    WHERE membership_status = 'C' AND NOT is_test_account
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_closed_id)
    FROM nearest JOIN links ON one = member_id
    WHERE other NOT IN (SELECT member_id FROM recurring.nearest)
    GROUP BY other
)
SELECT member_id, (SELECT count(*) FROM links WHERE one = member_id) AS neighbour_count,
       hops, nearest_closed_id
FROM ${real_member_ids} LEFT JOIN nearest USING (member_id)
