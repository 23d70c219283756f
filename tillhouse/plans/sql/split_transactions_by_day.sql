-- The delivered lines that have a sale day, with empty text as null.
SELECT sale_day, nullif(COLUMNS(* EXCLUDE (sale_day, source_path)), '')
FROM (SELECT trn_date::DATE AS sale_day, unnest(stored) FROM typed_deliveries)
WHERE sale_day IS NOT NULL
