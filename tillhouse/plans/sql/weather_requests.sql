-- One request for each place-day with a staged line that the cache lacks.
WITH wanted AS (
    SELECT
        t.trn_date::DATE AS weather_date, round(str_lat, 4) AS lat, round(str_lon, 4) AS lon,
        str_city AS city, str_cntry AS country
    FROM typed_transactions AS t
    JOIN typed_stores USING (str_id)
    WHERE weather_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY weather_date, lat, lon ORDER BY city, country)
)
SELECT
    weather_date, lat::DECIMAL(9, 6) AS latitude, lon::DECIMAL(9, 6) AS longitude, city, country,
    'latitude=' || lat || '&longitude=' || lon
        || '&start_date=' || weather_date || '&end_date=' || weather_date
        || '&hourly=temperature_2m,rain,showers,snowfall&timezone=Asia/Bangkok' AS request
FROM wanted
ANTI JOIN stg_weather AS w ON w.weather_date = wanted.weather_date
    AND round(w.latitude, 4) = lat AND round(w.longitude, 4) = lon
