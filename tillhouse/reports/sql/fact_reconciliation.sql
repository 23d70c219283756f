-- Every current line by what becomes of it on the way to the fact.
SELECT
    sale_day, trn_crncy AS currency,
    CASE WHEN store_id IS NULL THEN 'no_store' WHEN product_id IS NULL THEN 'no_product'
        WHEN NOT has_weather THEN 'no_weather' ELSE 'complete' END AS outcome,
    count(*) AS line_count,
    sum(trn_line_ttl)::DECIMAL(20, 2) AS sales_total,
    sum(trn_qty)::BIGINT AS quantity_total
FROM described_lines
GROUP BY ALL
