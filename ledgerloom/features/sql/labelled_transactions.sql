-- DuckDB's \s is ASCII only, so all white space but the line feed is first made a plain space.
SELECT *,
       coalesce(amount > 0 AND (channel_code = 'ACH' OR regexp_matches(
           spaced, '(?i)PAYROLL|DIRECT\s+DEP|DIR\s*DEP|ACH\s+CREDIT')), false) AS is_direct_deposit,
       coalesce(spelt_out OR regexp_matches(spaced, '(?i)NSF'), false) AS is_nsf,
       coalesce(spelt_out OR regexp_matches(
           spaced, '(^|[^\pL\pN_])(?i:NSF)($|[^\pL\pN_])'), false) AS is_nsf_whole_word,
       coalesce(amount < 0 AND channel_code = 'POS', false) AS is_debit_swipe
FROM (
    SELECT *,
           regexp_replace(description, '[\pZ\v\x{85}]', ' ', 'g') AS spaced,
           regexp_matches(
               spaced, '(?i)NON.SUFFICIENT|INSUFFICIENT\s+FUNDS|OVERDRAFT\s+FEE') AS spelt_out
    FROM txns
)
