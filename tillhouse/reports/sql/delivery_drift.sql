-- Each batch's shares next to the history's, over every value of either. The history has no batch.
WITH lines AS (
    SELECT * EXCLUDE (stored) FROM typed_deliveries
    UNION ALL BY NAME
    SELECT * EXCLUDE (stored, batch_id) FROM current_transactions
), counted AS (
    SELECT batch_id, column_name, nullif(trim(value, E' \t\r\n'), '') AS value, count(*) AS n
    FROM (
        SELECT batch_id,
            unnest(['str_id', 'trn_prd_id', 'trn_size', 'trn_clr', 'trn_qty', 'trn_dscnt',
                'trn_crncy', 'trn_type', 'trn_pymnt_mthd']) AS column_name,
            unnest([str_id::VARCHAR, trn_prd_id::VARCHAR, trn_size, trn_clr, trn_qty::VARCHAR,
                trn_dscnt::VARCHAR, trn_crncy, trn_type, trn_pymnt_mthd]) AS value
        FROM lines)
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY batch_id, column_name) AS share FROM counted
), sides AS (
    SELECT batch_id, column_name, value, n, share, NULL AS usual
    FROM shares WHERE batch_id IS NOT NULL
    UNION ALL
    SELECT batches.batch_id, column_name, value, 0, 0, share
    FROM shares, (SELECT DISTINCT batch_id FROM typed_deliveries) AS batches
    WHERE shares.batch_id IS NULL
), paired AS (
    SELECT batch_id, column_name, value, sum(n) AS n, sum(share) AS share, sum(usual) AS usual
    FROM sides GROUP BY ALL
)
SELECT
    batch_id, column_name, sum(n)::BIGINT AS row_count,
    count(*) FILTER (usual IS NULL) AS new_values,
    coalesce(sum(n) FILTER (usual IS NULL), 0)::BIGINT AS new_rows,
    CASE WHEN count(usual) > 0 THEN sum(abs(share - coalesce(usual, 0))) / 2 END AS distance
FROM paired
GROUP BY batch_id, column_name
