-- The ids that current rows use but no dimension holds.
WITH orphans (table_name, column_name, missing_id, created_at) AS (
    SELECT 'transactions', 'cstmr_id', r.cstmr_id, r.created_at
    FROM current_transactions AS r ANTI JOIN current_customers AS d ON r.cstmr_id = d.cstmr_id
    UNION ALL
    SELECT 'transactions', 'trn_prd_id', r.trn_prd_id, r.created_at
    FROM current_transactions AS r ANTI JOIN current_products AS d ON r.trn_prd_id = d.prd_id
    UNION ALL
    SELECT 'transactions', 'str_id', r.str_id, r.created_at
    FROM current_transactions AS r ANTI JOIN current_stores AS d ON r.str_id = d.str_id
    UNION ALL
    SELECT 'transactions', 'emply_id', r.emply_id, r.created_at
    FROM current_transactions AS r ANTI JOIN current_employees AS d ON r.emply_id = d.emply_id
    UNION ALL
    SELECT 'employees', 'str_id', r.str_id, r.created_at
    FROM current_employees AS r ANTI JOIN current_stores AS d ON r.str_id = d.str_id
)
SELECT
    table_name, column_name, missing_id, count(*) AS row_count, min(created_at) AS first_loaded_at
FROM orphans
GROUP BY ALL
