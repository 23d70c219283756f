-- Each uncached place-day of the delivered lines, at their current store, with its first answer.
WITH wanted AS (
    SELECT DISTINCT
        trn_date::DATE AS weather_date,
        round(str_lat, 4)::DECIMAL(9, 6) AS latitude,
        round(str_lon, 4)::DECIMAL(9, 6) AS longitude
    FROM typed_deliveries
    JOIN current_stores USING (str_id)
    WHERE trn_date IS NOT NULL AND str_lat IS NOT NULL AND str_lon IS NOT NULL
    EXCEPT
    SELECT weather_date, round(latitude, 4), round(longitude, 4) FROM stg_weather
)
SELECT
    wanted.*, coalesce(outcome = 'ok', false) AS fetched,
    temperature_avg, precipitation, rain, showers, snowfall
FROM wanted
LEFT JOIN (SELECT * FROM numbered_answers WHERE attempt = 1)
    USING (weather_date, latitude, longitude)
