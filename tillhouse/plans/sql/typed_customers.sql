-- Every staged version of the customers, typed; `stored` is the row as it was staged.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(cstmr_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS cstmr_id,
    TRY_CAST(regexp_extract(trim(cstmr_birthdate, E' \t\r\n'),
        '^\d{4}-\d\d-\d\d$') AS DATE) AS cstmr_birthdate
), stored
FROM stg_customers AS stored
