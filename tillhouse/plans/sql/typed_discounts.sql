-- Every staged version of the discounts, typed; `stored` is the row as it was staged.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(dscnt_start_date, E' \t\r\n'),
        '^\d{4}-\d\d-\d\d$') AS DATE) AS dscnt_start_date,
    TRY_CAST(regexp_extract(trim(dscnt_end_date, E' \t\r\n'),
        '^\d{4}-\d\d-\d\d$') AS DATE) AS dscnt_end_date,
    TRY_CAST(regexp_extract(trim(dscnt_value, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(3, 2)) AS dscnt_value
), stored
FROM stg_discounts AS stored
