-- For every delivered line, 1 for each rule that it breaks and 0 for each that it keeps.
SELECT
    str_id AS store_id,
    (coalesce(stored.trn_invc_id, '') = '')::INTEGER AS trn_invc_id_null_count,
    (coalesce(stored.trn_line, '') = '')::INTEGER AS trn_line_null_count,
    (coalesce(stored.cstmr_id, '') = '')::INTEGER AS cstmr_id_null_count,
    (coalesce(stored.trn_prd_id, '') = '')::INTEGER AS trn_prd_id_null_count,
    (coalesce(stored.trn_unit_prc, '') = '')::INTEGER AS trn_unit_prc_null_count,
    (coalesce(stored.trn_qty, '') = '')::INTEGER AS trn_qty_null_count,
    (coalesce(stored.trn_date, '') = '')::INTEGER AS trn_date_null_count,
    (coalesce(stored.trn_dscnt, '') = '')::INTEGER AS trn_dscnt_null_count,
    coalesce(wide_discount < 0, false)::INTEGER AS trn_dscnt_min_viol_count,
    coalesce(wide_discount > 1, false)::INTEGER AS trn_dscnt_max_viol_count
FROM typed_deliveries
