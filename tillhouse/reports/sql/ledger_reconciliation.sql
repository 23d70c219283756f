-- The rows that staging holds for each batch against those that the ledger recorded.
WITH staged (table_name, batch_id, n) AS (
    SELECT 'customers', batch_id, count(*) FROM stg_customers GROUP BY batch_id
    UNION ALL
    SELECT 'discounts', batch_id, count(*) FROM stg_discounts GROUP BY batch_id
    UNION ALL
    SELECT 'employees', batch_id, count(*) FROM stg_employees GROUP BY batch_id
    UNION ALL
    SELECT 'products', batch_id, count(*) FROM stg_products GROUP BY batch_id
    UNION ALL
    SELECT 'stores', batch_id, count(*) FROM stg_stores GROUP BY batch_id
    UNION ALL
    SELECT 'transactions', batch_id, count(*) FROM stg_transactions GROUP BY batch_id
), recorded (table_name, batch_id, entries, recorded_rows) AS (
    SELECT dest_name, source_name, count(*), sum(record_count)::BIGINT
    FROM audit_load_history
    WHERE status = 'success'
    GROUP BY ALL
)
SELECT
    table_name, batch_id, coalesce(n, 0) AS staged_rows, coalesce(entries, 0) AS successes,
    recorded_rows,
    CASE WHEN entries IS NULL THEN 'not_recorded' WHEN n IS NULL THEN 'not_staged'
        WHEN n IS DISTINCT FROM recorded_rows THEN 'count_differs'
        WHEN entries > 1 THEN 'loaded_twice' ELSE 'ok' END AS verdict
FROM staged
FULL JOIN recorded USING (table_name, batch_id)
