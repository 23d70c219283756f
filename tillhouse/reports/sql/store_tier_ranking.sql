-- Each store's monthly sales, ranked among the stores of its country and tier.
WITH months AS (
    SELECT
        store_id, sale_month, store_country, store_tier, str_emply_num,
        coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS sales_total
    FROM described_lines
    WHERE store_id IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (str_emply_num),
    CASE WHEN str_emply_num > 0 THEN sales_total::DOUBLE / str_emply_num END AS sales_per_employee,
    count(*) OVER peers AS peer_count,
    (rank() OVER (peers ORDER BY sales_total DESC))::INTEGER AS peer_rank
FROM months
WINDOW peers AS (PARTITION BY sale_month, store_country, store_tier)
