-- Every staged version of the products, typed; `stored` is the row as it was staged.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(prd_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS prd_id,
    TRY_CAST(regexp_extract(trim(prd_cost, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS prd_cost
), stored
FROM stg_products AS stored
