-- Each product attribute whose stored text differs from that of the load time before.
WITH loads AS (
    SELECT * EXCLUDE (stored, run_id, task_id) REPLACE (stored.prd_cost AS prd_cost)
    FROM typed_products
    WHERE prd_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY prd_id, created_at ORDER BY
        batch_id DESC, prd_ctgry DESC, prd_sub_ctgry DESC, prd_desc_pt DESC, prd_desc_de DESC,
        prd_desc_fr DESC, prd_desc_es DESC, prd_desc_en DESC, prd_desc_zh DESC, prd_color DESC,
        prd_sizes DESC, stored.prd_cost DESC)
)
SELECT
    prd_id, created_at AS changed_at, column_name, lag(new_value) OVER versions AS old_value,
    new_value, batch_id
FROM loads UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (prd_id, created_at, batch_id)))
)
WINDOW versions AS (PARTITION BY prd_id, column_name ORDER BY created_at)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
