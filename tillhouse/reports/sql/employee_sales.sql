-- Every employee's sales and rank in the home store.
WITH figures AS (
    SELECT
        e.emply_id, e.str_id AS home_store_id, emply_pstn,
        count(DISTINCT trn_invc_id) AS transaction_count,
        coalesce(sum(trn_qty), 0)::BIGINT AS quantity_total,
        count(*) FILTER (t.str_id <> e.str_id) AS away_lines
    FROM current_employees AS e
    LEFT JOIN current_transactions AS t ON t.emply_id = e.emply_id AND trn_type = 'Sale'
    WHERE e.emply_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE WHEN home_store_id IS NOT NULL
        THEN rank() OVER (PARTITION BY home_store_id ORDER BY transaction_count DESC)
    END::INTEGER AS store_rank
FROM figures
