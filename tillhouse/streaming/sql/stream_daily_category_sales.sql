-- Current sales with weather per day, store and category.
SELECT
    sale_day, store_id, product_category, temperature_avg, precipitation,
    count(*) AS line_count,
    coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS sales_total,
    coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total
FROM described_lines
WHERE sale_day IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
