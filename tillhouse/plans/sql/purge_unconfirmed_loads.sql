-- For each batch, the loads and rows that the ledger does and does not confirm.
WITH judged AS (
    SELECT batch_id, run_id, EXISTS (
        SELECT 1 FROM audit_load_history AS a
        WHERE a.source_name = t.batch_id AND a.run_id = t.run_id
            AND a.dest_name = 'transactions' AND a.status = 'success'
    ) AS confirmed
    FROM stg_transactions AS t
)
SELECT
    batch_id,
    count(DISTINCT run_id) AS loads,
    count(DISTINCT run_id) FILTER (NOT confirmed) AS unconfirmed_loads,
    count(*) FILTER (confirmed) AS kept_rows,
    count(*) FILTER (NOT confirmed) AS removed_rows,
    NOT bool_or(confirmed) AS needs_reload
FROM judged
GROUP BY batch_id
