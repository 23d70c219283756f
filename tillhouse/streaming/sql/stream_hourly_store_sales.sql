-- Sales per store, currency and hour, with each distinct stripped line counted once.
WITH lines AS (
    SELECT DISTINCT
        str_id, trn_date, trn_line_ttl, trn_qty,
        nullif(trim(trn_crncy, E' \t\r\n'), '') AS currency,
        [nullif(trim(v, E' \t\r\n'), '') FOR v IN [
            stored.trn_invc_id, stored.trn_line, stored.cstmr_id, stored.trn_prd_id,
            stored.trn_size, stored.trn_clr, stored.trn_unit_prc, stored.trn_qty, stored.trn_date,
            stored.trn_dscnt, stored.trn_line_ttl, stored.str_id, stored.emply_id, stored.trn_crncy,
            stored.trn_crncy_sbl, stored.trn_sku, stored.trn_type, stored.trn_pymnt_mthd,
            stored.trn_invc_ttl
        ]] AS stripped
    FROM typed_deliveries
    WHERE str_id IS NOT NULL AND trn_date IS NOT NULL
)
SELECT
    str_id AS store_id, currency, date_trunc('hour', trn_date) AS hour_start,
    count(*) AS line_count,
    coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS sales_total,
    coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total
FROM lines
GROUP BY ALL
