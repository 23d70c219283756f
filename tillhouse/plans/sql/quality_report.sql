-- The number of violations of each rule.
WITH customer_counts AS (
    SELECT
        count(*) FILTER (coalesce(cstmr_id, '') = '') AS cstmr_id_null_count,
        count(*) FILTER (coalesce(cstmr_name, '') = '') AS cstmr_name_null_count,
        count(*) FILTER (coalesce(cstmr_email, '') = '') AS cstmr_email_null_count,
        count(cstmr_id) - count(DISTINCT cstmr_id) AS cstmr_id_dup_count,
        count(*) FILTER (cstmr_gender NOT IN ('M', 'F')) AS cstmr_gender_invalid_value_count,
        count(*) FILTER (NOT regexp_full_match(cstmr_email, '[^@ ]+@[^@ ]+[.][^@ ]+'))
            AS cstmr_email_invalid_format_count,
        count(*) FILTER (NOT regexp_full_match(cstmr_tel, '[+]?[0-9 ().-]{7,}'))
            AS cstmr_tel_invalid_format_count
    FROM raw_customers
), line_counts AS (
    SELECT coalesce(sum(COLUMNS(* EXCLUDE (store_id))), 0)::BIGINT FROM line_violations
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customers' AS table_name, *
    FROM customer_counts UNPIVOT (violations FOR metric IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', * FROM line_counts UNPIVOT (violations FOR metric IN (COLUMNS(*)))
)
