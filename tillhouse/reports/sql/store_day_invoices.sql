-- The distinct sales invoices of each known store on each day that has any.
SELECT store_id, lat, lon, sale_day, count(DISTINCT trn_invc_id) AS invoices
FROM described_lines
WHERE trn_type = 'Sale' AND trn_invc_id IS NOT NULL AND sale_day IS NOT NULL
    AND store_id IS NOT NULL
GROUP BY ALL
