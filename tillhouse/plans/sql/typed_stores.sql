-- Every staged version of the stores, typed; `stored` is the row as it was staged.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(str_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS str_id,
    TRY_CAST(regexp_extract(trim(str_emply_num, E' \t\r\n'),
        '^[+-]?\d+$') AS INTEGER) AS str_emply_num,
    TRY_CAST(regexp_extract(trim(str_lat, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(9, 6)) AS str_lat,
    TRY_CAST(regexp_extract(trim(str_lon, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(9, 6)) AS str_lon
), stored
FROM stg_stores AS stored
