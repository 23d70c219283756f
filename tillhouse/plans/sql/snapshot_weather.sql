-- The newest weather row of each day and rounded place.
SELECT * REPLACE (
    CASE WHEN isfinite(temperature_avg) THEN temperature_avg END AS temperature_avg,
    CASE WHEN isfinite(precipitation) THEN precipitation END AS precipitation,
    CASE WHEN isfinite(rain) THEN rain END AS rain,
    CASE WHEN isfinite(showers) THEN showers END AS showers,
    CASE WHEN isfinite(snowfall) THEN snowfall END AS snowfall
)
FROM stg_weather AS w
QUALIFY 1 = row_number() OVER (
    PARTITION BY weather_date, round(latitude, 4), round(longitude, 4) ORDER BY
    created_at DESC, batch_id DESC, city DESC, country DESC, latitude DESC, longitude DESC,
    w.temperature_avg DESC, w.precipitation DESC, w.rain DESC, w.showers DESC, w.snowfall DESC,
    run_id DESC, task_id DESC)
