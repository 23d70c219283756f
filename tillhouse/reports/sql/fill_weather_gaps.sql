-- The latest weather, at most three days old, for each store day with lines.
WITH days AS (
    SELECT store_id, sale_day, lat, lon, count(*) AS line_count
    FROM described_lines
    WHERE store_id IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_id, sale_day, line_count,
    CASE WHEN weather_date = sale_day THEN 'exact' WHEN weather_date IS NOT NULL THEN 'carried'
        WHEN lat IS NULL OR lon IS NULL THEN 'no_location' ELSE 'missing' END AS coverage,
    weather_date AS source_date, temperature_avg, precipitation
FROM days
LEFT JOIN snapshot_weather ON round(latitude, 4) = lat AND round(longitude, 4) = lon
    AND weather_date BETWEEN sale_day - 3 AND sale_day
QUALIFY 1 = row_number() OVER (PARTITION BY store_id, sale_day ORDER BY weather_date DESC)
