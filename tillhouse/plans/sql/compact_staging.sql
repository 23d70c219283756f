-- The line versions that differ from the one before them.
SELECT * EXCLUDE (variant) FROM line_versions
QUALIFY variant IS DISTINCT FROM lead(variant) OVER (PARTITION BY trn_invc_id, trn_line ORDER BY
    created_at DESC, batch_id DESC, cstmr_id DESC, trn_prd_id DESC, trn_size DESC, trn_clr DESC,
    trn_unit_prc DESC, trn_qty DESC, trn_date DESC, trn_dscnt DESC, trn_line_ttl DESC, str_id DESC,
    emply_id DESC, trn_crncy DESC, trn_crncy_sbl DESC, trn_sku DESC, trn_type DESC,
    trn_pymnt_mthd DESC, trn_invc_ttl DESC, run_id DESC, task_id DESC)
