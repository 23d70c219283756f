-- Sales per currency by fiscal month, quarter and year, and in all.
WITH dated AS (
    SELECT *,
        trn_crncy AS currency,
        year(sale_day - INTERVAL 2 MONTH)::INTEGER AS fiscal_year,
        quarter(sale_day + INTERVAL 3 MONTH)::INTEGER AS fiscal_quarter,
        month(sale_day + INTERVAL 3 MONTH)::INTEGER AS fiscal_month
    FROM described_lines
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND year(sale_day) BETWEEN 2000 AND 2029
)
SELECT
    currency,
    CASE grouping(fiscal_year, fiscal_quarter, fiscal_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS period_level,
    fiscal_year, fiscal_quarter, fiscal_month,
    coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS sales_total,
    coalesce(sum(trn_line_ttl) FILTER (isodow(sale_day) > 5), 0)::DECIMAL(20, 2) AS weekend_sales,
    coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total,
    count(DISTINCT trn_invc_id) AS transaction_count
FROM dated
GROUP BY currency, ROLLUP (fiscal_year, fiscal_quarter, fiscal_month)
