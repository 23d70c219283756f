-- Each group's figures, worked out afresh for every day of loading, where they differ from before.
WITH load_days AS (
    SELECT DISTINCT created_at::DATE AS load_day FROM typed_transactions
), ranked AS (
    SELECT
        trn_invc_id, trn_line, str_id AS store_id, trn_date::DATE AS sale_day,
        trn_crncy AS currency, trn_line_ttl, trn_qty, created_at::DATE AS known_from,
        lag(created_at::DATE) OVER (PARTITION BY trn_invc_id, trn_line ORDER BY
            created_at DESC, batch_id DESC, stored.cstmr_id DESC, stored.trn_prd_id DESC,
            trn_size DESC, trn_clr DESC, stored.trn_unit_prc DESC, stored.trn_qty DESC,
            stored.trn_date DESC, stored.trn_dscnt DESC, stored.trn_line_ttl DESC,
            stored.str_id DESC, stored.emply_id DESC, trn_crncy DESC) AS replaced_on
    FROM typed_transactions
), figures AS (
    SELECT
        store_id, sale_day, currency, load_day,
        count(*) FILTER (known) AS line_count,
        coalesce(sum(trn_line_ttl) FILTER (known), 0) AS sales_total,
        coalesce(sum(trn_qty) FILTER (known), 0) AS quantity_total
    FROM (
        SELECT *, coalesce(load_day < replaced_on, true) AS known
        FROM ranked JOIN load_days ON load_day >= known_from)
    GROUP BY ALL
), changed AS (
    SELECT *, sales_total - lag(sales_total, 1, 0) OVER days AS sales_change
    FROM figures
    WINDOW days AS (PARTITION BY store_id, sale_day, currency ORDER BY load_day)
    QUALIFY sales_change <> 0 OR line_count <> lag(line_count, 1, 0) OVER days
        OR quantity_total <> lag(quantity_total, 1, 0) OVER days
)
SELECT
    store_id, sale_day, currency, load_day,
    (row_number() OVER (PARTITION BY store_id, sale_day, currency ORDER BY load_day))::INTEGER
        AS revision,
    line_count, sales_total::DECIMAL(20, 2) AS sales_total,
    quantity_total::BIGINT AS quantity_total, sales_change::DECIMAL(20, 2) AS sales_change
FROM changed
