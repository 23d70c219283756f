-- The recorded answers, numbered in the order in which requests for their place-day get them.
SELECT *, row_number() OVER (PARTITION BY weather_date, latitude, longitude ORDER BY response_id)
    AS attempt
FROM weather_daily_rollup
