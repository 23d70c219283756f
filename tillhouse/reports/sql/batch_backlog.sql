-- Every delivered batch with its size and what the ledger knows about it.
WITH delivered AS (
    SELECT 'customers' AS table_name, source_path FROM raw_customers
    UNION ALL
    SELECT 'transactions', source_path FROM raw_transactions
), batches AS (
    SELECT
        table_name,
        regexp_extract(source_path, table_name || '_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d') AS batch_id,
        count(*) AS row_count,
        count(DISTINCT source_path) AS file_count
    FROM delivered
    GROUP BY ALL
)
SELECT
    table_name, batch_id,
    try_strptime(right(batch_id, 19), '%Y-%m-%d_%H-%M-%S') AS source_created_at,
    row_count, file_count,
    count(id) AS attempts,
    first(status ORDER BY id DESC) AS last_status,
    batch_id <> '' AND count(*) FILTER (status = 'success') = 0 AS pending
FROM batches
LEFT JOIN audit_load_history ON source_name = batch_id AND dest_name = table_name
GROUP BY table_name, batch_id, row_count, file_count
