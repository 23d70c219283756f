-- The delivered lines that cannot be typed, with every reason.
WITH given AS (
    SELECT *, struct_pack(
        trn_invc_id := coalesce(trim(stored.trn_invc_id, E' \t\r\n'), '') <> '',
        trn_line := coalesce(trim(stored.trn_line, E' \t\r\n'), '') <> '',
        cstmr_id := coalesce(trim(stored.cstmr_id, E' \t\r\n'), '') <> '',
        trn_prd_id := coalesce(trim(stored.trn_prd_id, E' \t\r\n'), '') <> '',
        trn_unit_prc := coalesce(trim(stored.trn_unit_prc, E' \t\r\n'), '') <> '',
        trn_qty := coalesce(trim(stored.trn_qty, E' \t\r\n'), '') <> '',
        trn_date := coalesce(trim(stored.trn_date, E' \t\r\n'), '') <> '',
        trn_dscnt := coalesce(trim(stored.trn_dscnt, E' \t\r\n'), '') <> '',
        trn_line_ttl := coalesce(trim(stored.trn_line_ttl, E' \t\r\n'), '') <> '',
        str_id := coalesce(trim(stored.str_id, E' \t\r\n'), '') <> '',
        emply_id := coalesce(trim(stored.emply_id, E' \t\r\n'), '') <> '',
        trn_invc_ttl := coalesce(trim(stored.trn_invc_ttl, E' \t\r\n'), '') <> ''
    ) AS has
    FROM typed_deliveries
)
SELECT unnest(stored), list_sort(list_distinct([
    CASE WHEN NOT has.trn_invc_id THEN 'trn_invc_id_missing' END,
    CASE WHEN NOT has.trn_line THEN 'trn_line_missing' END,
    CASE WHEN NOT has.cstmr_id THEN 'cstmr_id_missing' END,
    CASE WHEN NOT has.trn_prd_id THEN 'trn_prd_id_missing' END,
    CASE WHEN NOT has.trn_unit_prc THEN 'trn_unit_prc_missing' END,
    CASE WHEN NOT has.trn_qty THEN 'trn_qty_missing' END,
    CASE WHEN NOT has.trn_date THEN 'trn_date_missing' END,
    CASE WHEN NOT has.trn_dscnt THEN 'trn_dscnt_missing' END,
    CASE WHEN has.trn_line AND trn_line IS NULL THEN 'trn_line_unreadable' END,
    CASE WHEN has.cstmr_id AND cstmr_id IS NULL THEN 'cstmr_id_unreadable' END,
    CASE WHEN has.trn_prd_id AND trn_prd_id IS NULL THEN 'trn_prd_id_unreadable' END,
    CASE WHEN has.trn_unit_prc AND trn_unit_prc IS NULL THEN 'trn_unit_prc_unreadable' END,
    CASE WHEN has.trn_qty AND trn_qty IS NULL THEN 'trn_qty_unreadable' END,
    CASE WHEN has.trn_date AND trn_date IS NULL THEN 'trn_date_unreadable' END,
    CASE WHEN has.trn_dscnt AND trn_dscnt IS NULL THEN 'trn_dscnt_unreadable' END,
    CASE WHEN has.trn_line_ttl AND trn_line_ttl IS NULL THEN 'trn_line_ttl_unreadable' END,
    CASE WHEN has.str_id AND str_id IS NULL THEN 'str_id_unreadable' END,
    CASE WHEN has.emply_id AND emply_id IS NULL THEN 'emply_id_unreadable' END,
    CASE WHEN has.trn_invc_ttl AND trn_invc_ttl IS NULL THEN 'trn_invc_ttl_unreadable' END,
    CASE WHEN trn_dscnt NOT BETWEEN 0 AND 1 THEN 'trn_dscnt_range' END
])) AS reasons
FROM given
WHERE len(reasons) > 0
