-- Each category's sales by the customer's country, gender and age.
WITH aged AS (
    SELECT
        c.cstmr_id, cstmr_cntry, cstmr_gender, product_category, trn_qty,
        year(sale_day) - year(cstmr_birthdate)
            - (strftime(sale_day, '%m%d') < strftime(cstmr_birthdate, '%m%d'))::INTEGER AS age
    FROM described_lines AS l
    LEFT JOIN current_customers AS c ON c.cstmr_id = l.cstmr_id
    WHERE trn_type = 'Sale' AND product_id IS NOT NULL
)
SELECT
    cstmr_cntry AS customer_country,
    CASE WHEN cstmr_gender IN ('M', 'F') THEN cstmr_gender ELSE 'unknown' END AS gender,
    CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN '0-24'
        WHEN age < 45 THEN '25-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band,
    product_category,
    count(*) AS line_count,
    count(DISTINCT cstmr_id) AS customer_count,
    coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total
FROM aged
GROUP BY ALL
