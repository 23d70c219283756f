-- The cache rows for the missing place-days whose first answer is usable.
SELECT
    r.weather_date, city, country, r.latitude, r.longitude,
    temperature_avg, precipitation, rain, showers, snowfall,
    TIMESTAMP '2024-05-15' AS created_at, '2024-05-15 00:00:00' AS batch_id,
    'manual' AS run_id, 'manual_task' AS task_id
FROM weather_requests AS r
JOIN numbered_answers USING (weather_date, latitude, longitude)
WHERE attempt = 1 AND outcome = 'ok'
