-- Exact statistics of every delivered column. A row that counts for nothing keeps the columns of
-- an empty table listed.
WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT * EXCLUDE (source_path), 1 AS n FROM raw_customers UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'transactions', *
    FROM (
        SELECT * EXCLUDE (source_path), 1 AS n FROM raw_transactions UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (n))))
), counted AS (
    SELECT table_name, column_name, v, trim(v, E' \t\r\n') AS bare, sum(n) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    sum(n) FILTER (v IS NULL)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (bare = ''), 0)::BIGINT AS blank_count,
    coalesce(sum(n) FILTER (bare NOT IN ('', v)), 0)::BIGINT AS padded_count,
    count(v) AS distinct_count,
    max(length(v))::INTEGER AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0)::BIGINT AS top_count
FROM counted
GROUP BY table_name, column_name
