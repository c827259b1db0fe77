SELECT member_id, product_count FROM ${unfilled_tonight}
