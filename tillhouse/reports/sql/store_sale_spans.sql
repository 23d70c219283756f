-- Each store's first and last sale day and its longest silence.
WITH days AS (
    SELECT DISTINCT str_id AS store_id, trn_date::DATE AS d
    FROM current_transactions
    WHERE str_id IS NOT NULL AND trn_date IS NOT NULL
), gaps AS (
    SELECT *, lead(d) OVER (PARTITION BY store_id ORDER BY d) - d - 1 AS gap FROM days
)
SELECT
    store_id, min(d) AS first_day, max(d) AS last_day,
    count(*) AS active_days,
    max(d) - min(d) + 1 - count(*) AS silent_days,
    coalesce(max(gap), 0)::INTEGER AS longest_gap_days,
    first(d + 1 ORDER BY gap DESC, d) FILTER (gap > 0) AS longest_gap_start
FROM gaps
GROUP BY store_id
