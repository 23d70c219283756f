-- The store days whose invoices lie more than three median deviations from the store's median.
WITH days AS (
    SELECT
        store_id, sale_day, temperature_avg, precipitation, count(DISTINCT trn_invc_id) AS invoices
    FROM described_lines
    WHERE trn_invc_id IS NOT NULL AND sale_day IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
), centered AS (
    SELECT *, median(invoices) OVER (PARTITION BY store_id) AS median_invoices FROM days
)
SELECT
    store_id, sale_day, invoices, median_invoices,
    median(abs(invoices - median_invoices)) OVER (PARTITION BY store_id) AS median_deviation,
    temperature_avg, precipitation
FROM centered
QUALIFY abs(invoices - median_invoices) > 3 * greatest(median_deviation, 1)
