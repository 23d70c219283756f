-- Monthly units per product, costed as known at each sale and as known today.
WITH costed AS (
    SELECT l.product_id, l.sale_month, l.trn_qty, l.prd_cost AS today, v.prd_cost AS at_sale
    FROM described_lines AS l
    LEFT JOIN typed_products AS v ON v.prd_id = l.product_id AND v.created_at <= l.trn_date
    WHERE trn_type = 'Sale' AND trn_date IS NOT NULL AND trn_qty IS NOT NULL
        AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY trn_invc_id, trn_line ORDER BY
        v.created_at DESC, v.batch_id DESC, v.prd_ctgry DESC, v.prd_sub_ctgry DESC,
        v.prd_desc_pt DESC, v.prd_desc_de DESC, v.prd_desc_fr DESC, v.prd_desc_es DESC,
        v.prd_desc_en DESC, v.prd_desc_zh DESC, v.prd_color DESC, v.prd_sizes DESC,
        v.stored.prd_cost DESC)
)
SELECT
    product_id, sale_month,
    sum(trn_qty)::BIGINT AS quantity_total,
    count(*) - count(at_sale) AS uncosted_lines,
    coalesce(sum(trn_qty * at_sale::DECIMAL(20, 2)), 0)::DECIMAL(30, 2) AS cost_then,
    sum(trn_qty * today::DECIMAL(20, 2))::DECIMAL(30, 2) AS cost_now
FROM costed
GROUP BY ALL
