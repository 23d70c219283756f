-- Row, null and distinct counts for every column of every snapshot.
SELECT
    table_name, column_name, staged_rows, counts[1] AS current_rows,
    counts[1] - counts[2] AS null_values, counts[3] AS distinct_values
FROM (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM stg_customers) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * EXCLUDE (created_at, batch_id, run_id, task_id, stored)
            FROM current_customers)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'discounts' AS table_name, (SELECT count(*) FROM stg_discounts) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * FROM current_discounts)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employees' AS table_name, (SELECT count(*) FROM stg_employees) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * EXCLUDE (created_at, batch_id, run_id, task_id, stored)
            FROM current_employees)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, (SELECT count(*) FROM stg_products) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * EXCLUDE (created_at, batch_id, run_id, task_id, stored)
            FROM current_products)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores' AS table_name, (SELECT count(*) FROM stg_stores) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * EXCLUDE (created_at, batch_id, run_id, task_id, stored)
            FROM current_stores)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions' AS table_name, (SELECT count(*) FROM stg_transactions) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * EXCLUDE (created_at, batch_id, run_id, task_id, stored)
            FROM current_transactions)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather' AS table_name, (SELECT count(*) FROM stg_weather) AS staged_rows, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (SELECT * EXCLUDE (created_at, batch_id, run_id, task_id) FROM snapshot_weather)
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
