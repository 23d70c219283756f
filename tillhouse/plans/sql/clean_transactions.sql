-- The delivered lines, stripped.
SELECT
    nullif(trim(COLUMNS(* EXCLUDE (source_path)), E' \t\r\n'), ''),
    'transactions_2024-05-15_00-00-00' AS batch_id
FROM raw_transactions
