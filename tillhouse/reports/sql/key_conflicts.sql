-- How the versions of each line that was staged more than once relate.
WITH ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY trn_invc_id, trn_line ORDER BY created_at DESC, batch_id DESC
    ) AS load_rank
    FROM line_versions
)
SELECT
    trn_invc_id, trn_line,
    count(*) AS staged_rows,
    count(DISTINCT batch_id) AS batches,
    count(DISTINCT variant) AS variants,
    min(created_at) AS first_loaded_at,
    max(created_at) AS last_loaded_at,
    CASE WHEN variants = 1 THEN 'resend'
        WHEN count(DISTINCT variant) FILTER (load_rank = 1) > 1 THEN 'ambiguous'
        ELSE 'corrected' END AS conflict
FROM ranked
GROUP BY trn_invc_id, trn_line
HAVING count(*) > 1
