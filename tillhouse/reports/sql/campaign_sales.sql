-- The sales that each campaign covered.
WITH sales AS (
    SELECT * FROM described_lines WHERE trn_type = 'Sale' AND product_id IS NOT NULL
)
SELECT
    c.*,
    count(product_id) AS line_count,
    count(DISTINCT trn_invc_id) AS transaction_count,
    coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total,
    count(*) FILTER (trn_dscnt >= dscnt_value) AS honoured_lines
FROM current_discounts AS c
LEFT JOIN sales ON sale_day BETWEEN dscnt_start_date AND coalesce(dscnt_end_date, 'infinity')
    AND (dscnt_ctgry IS NULL OR dscnt_ctgry = product_category)
    AND (dscnt_sub_ctgry IS NULL OR dscnt_sub_ctgry = prd_sub_ctgry)
GROUP BY ALL
