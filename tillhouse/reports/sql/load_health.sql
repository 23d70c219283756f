-- Attempts, failures, rows and seconds per table and day.
WITH entries AS (
    SELECT *,
        count(*) FILTER (status = 'success') OVER (PARTITION BY dest_name, source_name) AS loads,
        CASE WHEN status = 'success' AND isfinite(duration) THEN duration END AS seconds
    FROM audit_load_history
)
SELECT
    dest_name, created_at::DATE AS load_day,
    count(*) AS attempts,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'fail') AS failures,
    count(*) FILTER (loads = 0) AS unresolved,
    coalesce(sum(record_count) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
    median(seconds) AS median_seconds,
    max(seconds) AS max_seconds
FROM entries
GROUP BY ALL
