WITH profile AS (
    SELECT member_id, credit_score::DOUBLE AS score, annual_income::DOUBLE AS income,
           debt_to_income_ratio::DOUBLE AS ratio, is_employee AS employee, is_minor AS minor
    FROM ${member_extract}
)
SELECT member_id,
       coalesce(score, median(score) OVER ()) AS credit_score,
       coalesce(income, median(income) OVER ()) AS annual_income,
       coalesce(ratio, median(ratio) OVER ()) AS debt_to_income_ratio,
       coalesce(employee, false) AS is_employee,
       coalesce(minor, false) AS is_minor,
       (list_count([credit_score, annual_income, debt_to_income_ratio]) + 2
        - list_count([score, income, ratio]) - list_count([employee, minor]))::INT AS filled_count
FROM profile
