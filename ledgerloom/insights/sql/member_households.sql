WITH RECURSIVE folded AS (
    SELECT member_id, phone_number, zip_code,
           translate(trim(COLUMNS(['email_address', 'address_line1']), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS '\0'
    FROM members WHERE NOT is_test_account
),
contacts (member_id, kind, detail, place) AS (
    SELECT member_id, 'email', email_address, '-' FROM folded
    UNION ALL
    SELECT member_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g'), '-' FROM folded
    UNION ALL
    SELECT member_id, 'address', regexp_replace(address_line1, ' +', ' ', 'g'), zip_code FROM folded
),
links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM contacts a JOIN contacts b USING (kind, detail, place)
    WHERE detail <> '' AND place <> ''
),
reach (member_id, origin) AS (
    SELECT member_id, member_id FROM folded
    UNION
    SELECT other, origin FROM reach JOIN links ON one = member_id WHERE origin < other
),
placed AS (SELECT member_id, min(origin) AS household_id FROM reach GROUP BY ALL),
totals AS (
    SELECT household_id, count(DISTINCT member_id) AS household_size,
           count(DISTINCT account_type_code) AS household_product_count,
           coalesce(sum(current_balance), 0)::DECIMAL(25, 2) AS household_balance
    FROM placed LEFT JOIN ${account_extract} USING (member_id) GROUP BY ALL
)
SELECT * FROM placed JOIN totals USING (household_id)
