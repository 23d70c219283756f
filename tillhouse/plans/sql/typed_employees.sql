-- Every staged version of the employees, typed; `stored` is the row as it was staged.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(emply_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS emply_id,
    TRY_CAST(regexp_extract(trim(str_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS str_id
), stored
FROM stg_employees AS stored
