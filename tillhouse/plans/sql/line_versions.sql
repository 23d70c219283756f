-- Every staged line as stored, but for its typed line number; `variant` lists its other values.
SELECT * EXCLUDE (line) REPLACE (line AS trn_line), [
    cstmr_id, trn_prd_id, trn_size, trn_clr, trn_unit_prc, trn_qty, trn_date, trn_dscnt,
    trn_line_ttl, str_id, emply_id, trn_crncy, trn_crncy_sbl, trn_sku, trn_type, trn_pymnt_mthd,
    trn_invc_ttl
] AS variant
FROM (SELECT unnest(stored), trn_line AS line FROM typed_transactions)
