-- Each store's daily sales without gaps, with weekly and month-to-date figures.
WITH sold AS (
    SELECT str_id AS store_id, trn_date::DATE AS sale_day, sum(trn_line_ttl) AS amount
    FROM current_transactions
    WHERE str_id IS NOT NULL AND trn_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store_id,
        unnest(generate_series(min(sold.sale_day), max(sold.sale_day), INTERVAL 1 DAY))::DATE
            AS sale_day
    FROM sold
    GROUP BY store_id
), series AS (
    SELECT store_id, sale_day, coalesce(amount, 0)::DECIMAL(20, 2) AS sales_total
    FROM days LEFT JOIN sold USING (store_id, sale_day)
)
SELECT *,
    (sum(sales_total) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(20, 2) AS sales_7_days,
    lag(sales_total, 7) OVER by_day AS sales_week_before,
    (sum(sales_total) OVER in_month)::DECIMAL(20, 2) AS sales_month_to_date
FROM series
WINDOW
    by_day AS (PARTITION BY store_id ORDER BY sale_day),
    in_month AS (PARTITION BY store_id, date_trunc('month', sale_day) ORDER BY sale_day)
