-- One wide row per current line.
SELECT
    trn_invc_id, trn_line, trn_date, strftime(sale_day, '%Y%m%d')::INTEGER AS date_key, trn_type,
    trn_qty, trn_line_ttl, trn_crncy, l.cstmr_id, cstmr_cntry, cstmr_gender, l.emply_id, emply_pstn,
    l.str_id, store_city AS str_city, store_country AS str_cntry, trn_prd_id,
    product_category AS prd_ctgry, prd_sub_ctgry, prd_cost, temperature_avg, precipitation
FROM described_lines AS l
LEFT JOIN current_customers AS c ON c.cstmr_id = l.cstmr_id
LEFT JOIN current_employees AS e ON e.emply_id = l.emply_id
