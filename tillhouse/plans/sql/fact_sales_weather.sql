-- Sales by sale time, store and product, with that day's weather.
SELECT
    trn_date AS weather_date, store_id, store_city, store_country, store_tier, product_id,
    product_category, temperature_avg, precipitation,
    sum(trn_line_ttl)::DECIMAL(20, 2) AS sales_total,
    sum(trn_qty)::BIGINT AS quantity_total,
    count(DISTINCT trn_invc_id) AS transaction_count
FROM described_lines
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
