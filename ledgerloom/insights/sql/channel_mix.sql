WITH uses AS (
    SELECT member_id, channel_code AS code, count(*) AS n,
           code IN ('ATM', 'ACH', 'WEB', 'TEL', 'BR', 'POS', 'WIRE') AS is_known
    FROM ${transactions_90d} GROUP BY member_id, code
)
SELECT member_id,
       max(if(code = 'ATM', n, 0)) AS atm_count, max(if(code = 'ACH', n, 0)) AS ach_count,
       max(if(code = 'WEB', n, 0)) AS web_count, max(if(code = 'TEL', n, 0)) AS tel_count,
       max(if(code = 'BR', n, 0)) AS br_count, max(if(code = 'POS', n, 0)) AS pos_count,
       max(if(code = 'WIRE', n, 0)) AS wire_count,
       coalesce(sum(n) FILTER (is_known IS NOT TRUE), 0)::BIGINT AS other_count,
       first(code ORDER BY n DESC, code) FILTER (is_known) AS main_channel
FROM ${active_member_ids} LEFT JOIN uses USING (member_id)
GROUP BY ALL
