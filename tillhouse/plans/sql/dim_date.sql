-- The date dimension from the first staged sale to the last.
WITH days AS (
    SELECT unnest(generate_series(min(trn_date::DATE), max(trn_date::DATE), INTERVAL 1 DAY))::DATE
        AS d
    FROM typed_transactions
)
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key,
    d AS full_date,
    dayname(d) AS day_of_week,
    CASE WHEN isodow(d) > 5 THEN 'Weekend' ELSE 'Weekday' END AS weekday_indicator,
    'Non-Holiday' AS holiday_indicator,
    day(d)::INTEGER AS day_in_month,
    dayofyear(d)::INTEGER AS day_in_year,
    weekofyear(d)::INTEGER AS week_in_year,
    day(d + 1) = 1 AS is_last_day_in_month,
    month(d)::INTEGER AS calendar_month,
    monthname(d) AS calendar_month_name,
    quarter(d)::INTEGER AS calendar_quarter,
    year(d)::INTEGER AS calendar_year,
    month(d + INTERVAL 3 MONTH)::INTEGER AS fiscal_month,
    quarter(d + INTERVAL 3 MONTH)::INTEGER AS fiscal_quarter,
    year(d - INTERVAL 2 MONTH)::INTEGER AS fiscal_year
FROM days
