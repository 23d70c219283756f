-- Each store's mean invoices on wet and on dry days.
WITH spans AS (
    SELECT store_id, lat, lon, min(sale_day) AS first_day, max(sale_day) AS last_day
    FROM store_day_invoices
    GROUP BY ALL
)
SELECT
    s.store_id,
    count(*) FILTER (precipitation >= 1) AS wet_days,
    count(*) FILTER (precipitation < 1) AS dry_days,
    avg(coalesce(invoices, 0)) FILTER (precipitation >= 1) AS wet_mean,
    avg(coalesce(invoices, 0)) FILTER (precipitation < 1) AS dry_mean,
    wet_mean / nullif(dry_mean, 0) AS wet_ratio
FROM spans AS s
LEFT JOIN snapshot_weather ON round(latitude, 4) = s.lat AND round(longitude, 4) = s.lon
    AND weather_date BETWEEN first_day AND last_day
LEFT JOIN store_day_invoices AS d ON d.store_id = s.store_id AND d.sale_day = weather_date
GROUP BY s.store_id
