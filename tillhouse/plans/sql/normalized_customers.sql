-- The delivered customers, normalized, with the batch that delivered each.
SELECT
    nullif(trim(cstmr_id, E' \t\r\n'), '') AS cstmr_id,
    nullif(trim(cstmr_name, E' \t\r\n'), '') AS cstmr_name,
    lower(nullif(trim(cstmr_email, E' \t\r\n'), '')) AS cstmr_email,
    nullif(regexp_replace(cstmr_tel, '[^0-9+]', '', 'g'), '') AS cstmr_tel,
    nullif(trim(cstmr_city, E' \t\r\n'), '') AS cstmr_city,
    nullif(trim(cstmr_cntry, E' \t\r\n'), '') AS cstmr_cntry,
    nullif(trim(cstmr_gender, E' \t\r\n'), '') AS cstmr_gender,
    TRY_CAST(regexp_extract(
        regexp_replace(trim(cstmr_birthdate, E' \t\r\n'), '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1'),
        '^\d{4}-\d\d-\d\d$') AS DATE) AS cstmr_birthdate,
    nullif(trim(cstmr_job_title, E' \t\r\n'), '') AS cstmr_job_title,
    regexp_extract(source_path, 'customers_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d') AS batch_id
FROM raw_customers
