-- What each category sells in each country in each kind of weather.
SELECT
    store_country, product_category,
    CASE WHEN temperature_avg < 0 THEN 'freezing' WHEN temperature_avg < 10 THEN 'cold'
        WHEN temperature_avg < 20 THEN 'mild' WHEN temperature_avg >= 20 THEN 'warm'
        ELSE 'unknown' END AS temperature_band,
    CASE WHEN precipitation >= 1 THEN 'wet' WHEN precipitation < 1 THEN 'dry'
        ELSE 'unknown' END AS rain_band,
    sum(trn_line_ttl)::DECIMAL(20, 2) AS sales_total,
    sum(trn_qty)::BIGINT AS quantity_total,
    count(DISTINCT trn_invc_id) AS transaction_count,
    count(DISTINCT (store_id, sale_day)) FILTER (sale_day IS NOT NULL) AS store_days
FROM described_lines
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
