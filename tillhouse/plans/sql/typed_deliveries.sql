-- Every delivered line, typed; `stored` is the row as it was delivered.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(trn_line, E' \t\r\n'),
        '^[+-]?\d+$') AS INTEGER) AS trn_line,
    TRY_CAST(regexp_extract(trim(cstmr_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS cstmr_id,
    TRY_CAST(regexp_extract(trim(trn_prd_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS trn_prd_id,
    TRY_CAST(regexp_extract(trim(trn_unit_prc, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS trn_unit_prc,
    TRY_CAST(regexp_extract(trim(trn_qty, E' \t\r\n'),
        '^[+-]?\d+$') AS INTEGER) AS trn_qty,
    TRY_CAST(regexp_extract(trim(trn_date, E' \t\r\n'),
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS trn_date,
    TRY_CAST(regexp_extract(trim(trn_dscnt, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(3, 2)) AS trn_dscnt,
    TRY_CAST(regexp_extract(trim(trn_line_ttl, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS trn_line_ttl,
    TRY_CAST(regexp_extract(trim(str_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS str_id,
    TRY_CAST(regexp_extract(trim(emply_id, E' \t\r\n'),
        '^[+-]?\d+$') AS BIGINT) AS emply_id,
    TRY_CAST(regexp_extract(trim(trn_invc_ttl, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS trn_invc_ttl
),
    TRY_CAST(regexp_extract(trim(trn_dscnt, E' \t\r\n'),
        '^[+-]?\d+(\.\d+)?$') AS DECIMAL(28, 10)) AS wide_discount,
    regexp_extract(source_path, 'transactions_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d') AS batch_id,
    stored
FROM raw_transactions AS stored
