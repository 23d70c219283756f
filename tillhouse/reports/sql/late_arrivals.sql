-- Per store, the days between a sale and the first load of its line.
WITH first_loads AS (
    SELECT trn_invc_id, trn_line, min(created_at)::DATE AS loaded_on
    FROM typed_transactions
    GROUP BY ALL
), lags AS (
    SELECT str_id AS store_id, loaded_on - trn_date::DATE AS days
    FROM current_transactions AS t
    JOIN first_loads AS f ON f.trn_invc_id IS NOT DISTINCT FROM t.trn_invc_id
        AND f.trn_line IS NOT DISTINCT FROM t.trn_line
    WHERE trn_date IS NOT NULL
)
SELECT
    store_id,
    count(*) AS line_count,
    count(*) FILTER (days > 1) AS late_lines,
    list(days ORDER BY days)[(count(*) + 1) // 2]::INTEGER AS median_lag_days,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100]::INTEGER AS p99_lag_days,
    max(days)::INTEGER AS max_lag_days
FROM lags
GROUP BY store_id
