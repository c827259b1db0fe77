SELECT * REPLACE (
    nullif(transaction_type_code, '') AS transaction_type_code,
    nullif(transaction_type_description, '') AS transaction_type_description,
    nullif(channel_code, '') AS channel_code,
    nullif(description, '') AS description,
    nullif(merchant_name, '') AS merchant_name,
    nullif(merchant_category_code, '') AS merchant_category_code,
    nullif(check_number, '') AS check_number,
    nullif(routing_number, '') AS routing_number
)
FROM ${transactions_180d}
