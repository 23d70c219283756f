-- Each recorded response's daily measures, or why it has none.
WITH parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.hourly') AS hourly,
        json_extract(hourly, ['$.temperature_2m', '$.rain', '$.showers', '$.snowfall']) AS series
    FROM weather_responses
), judged AS (
    SELECT *,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'no_answer'
            WHEN json_type(hourly) = 'OBJECT' AND list_bool_and([
                regexp_full_match(coalesce(s::VARCHAR, 'null'), 'null|\[[-+0-9.eE,]*\]')
                FOR s IN series
            ]) THEN 'ok'
            ELSE 'bad_body'
        END AS outcome,
        CASE WHEN outcome = 'ok' THEN [TRY_CAST(s AS DOUBLE[]) FOR s IN series] END AS hours
    FROM parsed
)
SELECT
    response_id, weather_date, latitude, longitude, outcome,
    list_avg(hours[1]) AS temperature_avg,
    list_sum(hours[2]) AS precipitation,
    list_sum(hours[2]) AS rain,
    list_sum(hours[3]) AS showers,
    list_sum(hours[4]) AS snowfall
FROM judged
