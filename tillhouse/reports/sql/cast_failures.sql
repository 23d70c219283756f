-- Every unreadable staged value. A cell is (column, stored text, reads as null, is in the key).
WITH cells (table_name, is_current, created_at, cell) AS (
    SELECT 'customers', false, created_at, unnest([
        ('cstmr_id', stored.cstmr_id, cstmr_id IS NULL, true),
        ('cstmr_birthdate', stored.cstmr_birthdate, cstmr_birthdate IS NULL, false)
    ]) FROM typed_customers
    UNION ALL
    SELECT 'customers', true, created_at, unnest([
        ('cstmr_birthdate', stored.cstmr_birthdate, cstmr_birthdate IS NULL, false)
    ]) FROM current_customers
    UNION ALL
    SELECT 'discounts', false, created_at, unnest([
        ('dscnt_start_date', stored.dscnt_start_date, dscnt_start_date IS NULL, true),
        ('dscnt_end_date', stored.dscnt_end_date, dscnt_end_date IS NULL, true),
        ('dscnt_value', stored.dscnt_value, dscnt_value IS NULL, true)
    ]) FROM typed_discounts
    UNION ALL
    SELECT 'employees', false, created_at, unnest([
        ('emply_id', stored.emply_id, emply_id IS NULL, true),
        ('str_id', stored.str_id, str_id IS NULL, false)
    ]) FROM typed_employees
    UNION ALL
    SELECT 'employees', true, created_at, unnest([
        ('str_id', stored.str_id, str_id IS NULL, false)
    ]) FROM current_employees
    UNION ALL
    SELECT 'products', false, created_at, unnest([
        ('prd_id', stored.prd_id, prd_id IS NULL, true),
        ('prd_cost', stored.prd_cost, prd_cost IS NULL, false)
    ]) FROM typed_products
    UNION ALL
    SELECT 'products', true, created_at, unnest([
        ('prd_cost', stored.prd_cost, prd_cost IS NULL, false)
    ]) FROM current_products
    UNION ALL
    SELECT 'stores', false, created_at, unnest([
        ('str_id', stored.str_id, str_id IS NULL, true),
        ('str_emply_num', stored.str_emply_num, str_emply_num IS NULL, false),
        ('str_lat', stored.str_lat, str_lat IS NULL, false),
        ('str_lon', stored.str_lon, str_lon IS NULL, false)
    ]) FROM typed_stores
    UNION ALL
    SELECT 'stores', true, created_at, unnest([
        ('str_emply_num', stored.str_emply_num, str_emply_num IS NULL, false),
        ('str_lat', stored.str_lat, str_lat IS NULL, false),
        ('str_lon', stored.str_lon, str_lon IS NULL, false)
    ]) FROM current_stores
    UNION ALL
    SELECT 'transactions', false, created_at, unnest([
        ('trn_line', stored.trn_line, trn_line IS NULL, true),
        ('cstmr_id', stored.cstmr_id, cstmr_id IS NULL, false),
        ('trn_prd_id', stored.trn_prd_id, trn_prd_id IS NULL, false),
        ('trn_unit_prc', stored.trn_unit_prc, trn_unit_prc IS NULL, false),
        ('trn_qty', stored.trn_qty, trn_qty IS NULL, false),
        ('trn_date', stored.trn_date, trn_date IS NULL, false),
        ('trn_dscnt', stored.trn_dscnt, trn_dscnt IS NULL, false),
        ('trn_line_ttl', stored.trn_line_ttl, trn_line_ttl IS NULL, false),
        ('str_id', stored.str_id, str_id IS NULL, false),
        ('emply_id', stored.emply_id, emply_id IS NULL, false),
        ('trn_invc_ttl', stored.trn_invc_ttl, trn_invc_ttl IS NULL, false)
    ]) FROM typed_transactions
    UNION ALL
    SELECT 'transactions', true, created_at, unnest([
        ('cstmr_id', stored.cstmr_id, cstmr_id IS NULL, false),
        ('trn_prd_id', stored.trn_prd_id, trn_prd_id IS NULL, false),
        ('trn_unit_prc', stored.trn_unit_prc, trn_unit_prc IS NULL, false),
        ('trn_qty', stored.trn_qty, trn_qty IS NULL, false),
        ('trn_date', stored.trn_date, trn_date IS NULL, false),
        ('trn_dscnt', stored.trn_dscnt, trn_dscnt IS NULL, false),
        ('trn_line_ttl', stored.trn_line_ttl, trn_line_ttl IS NULL, false),
        ('str_id', stored.str_id, str_id IS NULL, false),
        ('emply_id', stored.emply_id, emply_id IS NULL, false),
        ('trn_invc_ttl', stored.trn_invc_ttl, trn_invc_ttl IS NULL, false)
    ]) FROM current_transactions
)
SELECT
    table_name, cell[1] AS column_name, cell[2] AS bad_value,
    count(*) FILTER (NOT is_current) AS staged_rows,
    CASE WHEN NOT bool_or(cell[4]) THEN count(*) FILTER (is_current) END AS current_rows,
    min(created_at) AS first_loaded_at
FROM cells
WHERE cell[3] AND trim(cell[2], E' \t\r\n') <> ''
GROUP BY ALL
