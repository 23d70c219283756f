-- Each missing place-day with its first usable answer, and the requests needed to settle it.
SELECT
    r.weather_date, r.latitude, r.longitude,
    coalesce(min(attempt) FILTER (outcome = 'ok'), count(attempt) + 1)::INTEGER AS requests,
    count(*) FILTER (outcome = 'ok') > 0 AS filled,
    first(temperature_avg ORDER BY attempt) FILTER (outcome = 'ok') AS temperature_avg,
    first(precipitation ORDER BY attempt) FILTER (outcome = 'ok') AS precipitation,
    first(rain ORDER BY attempt) FILTER (outcome = 'ok') AS rain,
    first(showers ORDER BY attempt) FILTER (outcome = 'ok') AS showers,
    first(snowfall ORDER BY attempt) FILTER (outcome = 'ok') AS snowfall
FROM weather_requests AS r
LEFT JOIN numbered_answers USING (weather_date, latitude, longitude)
GROUP BY ALL
