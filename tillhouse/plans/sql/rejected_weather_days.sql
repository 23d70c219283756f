-- The missing place-days whose first request fails, with the reason.
WITH first_answers AS (
    SELECT a.*, http_status
    FROM numbered_answers AS a JOIN weather_responses USING (response_id)
    WHERE attempt = 1
)
SELECT r.* EXCLUDE (request), http_status, coalesce(a.outcome, 'unavailable') AS outcome
FROM weather_requests AS r
LEFT JOIN first_answers AS a USING (weather_date, latitude, longitude)
WHERE a.outcome IS DISTINCT FROM 'ok'
