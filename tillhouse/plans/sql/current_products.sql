-- The newest version of each key of the products. DuckDB sorts nulls last.
SELECT * FROM typed_products
QUALIFY 1 = row_number() OVER (PARTITION BY prd_id ORDER BY
    created_at DESC, batch_id DESC, prd_ctgry DESC, prd_sub_ctgry DESC, prd_desc_pt DESC,
    prd_desc_de DESC, prd_desc_fr DESC, prd_desc_es DESC, prd_desc_en DESC, prd_desc_zh DESC,
    prd_color DESC, prd_sizes DESC, stored.prd_cost DESC, run_id DESC, task_id DESC)
