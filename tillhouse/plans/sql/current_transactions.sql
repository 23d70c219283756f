-- The newest version of each key of the transactions. DuckDB sorts nulls last.
SELECT * FROM typed_transactions
QUALIFY 1 = row_number() OVER (PARTITION BY trn_invc_id, trn_line ORDER BY
    created_at DESC, batch_id DESC, stored.cstmr_id DESC, stored.trn_prd_id DESC, trn_size DESC,
    trn_clr DESC, stored.trn_unit_prc DESC, stored.trn_qty DESC, stored.trn_date DESC,
    stored.trn_dscnt DESC, stored.trn_line_ttl DESC, stored.str_id DESC, stored.emply_id DESC,
    trn_crncy DESC, trn_crncy_sbl DESC, trn_sku DESC, trn_type DESC, trn_pymnt_mthd DESC,
    stored.trn_invc_ttl DESC, run_id DESC, task_id DESC)
