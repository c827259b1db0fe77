SELECT change_id, original.transaction_date AS raw_text, transaction_date,
       raw_text IS NOT NULL AND transaction_date IS NULL AS unreadable
FROM ${typed_changes}
