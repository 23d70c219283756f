-- The ten best-selling products of each country, category and month.
WITH totals AS (
    SELECT
        store_country, product_category, sale_month, product_id,
        coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total,
        coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS sales_total
    FROM described_lines
    WHERE trn_type = 'Sale' AND sale_day IS NOT NULL AND store_id IS NOT NULL
        AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_country, product_category, sale_month,
    row_number() OVER (
        PARTITION BY store_country, product_category, sale_month
        ORDER BY quantity_total DESC, sales_total DESC, product_id
    )::INTEGER AS product_rank,
    product_id, quantity_total, sales_total
FROM totals
QUALIFY product_rank <= 10
