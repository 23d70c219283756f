-- Per category, the least-squares fit of a store's daily units on temperature and rain.
WITH sales AS (
    SELECT * FROM described_lines
    WHERE trn_type = 'Sale' AND product_id IS NOT NULL AND temperature_avg IS NOT NULL
        AND precipitation IS NOT NULL
), days AS (
    SELECT DISTINCT
        store_id, sale_day, temperature_avg AS t, precipitation AS p,
        unnest((SELECT list_distinct(list(product_category)) FROM sales)) AS product_category
    FROM sales
), targets AS (
    SELECT store_id, sale_day, product_category, t, p, coalesce(sum(trn_qty), 0) AS y
    FROM days
    LEFT JOIN sales USING (store_id, sale_day, product_category)
    GROUP BY ALL
), fits AS (
    SELECT
        product_category, count(*) AS observations, avg(y) AS my, avg(t) AS mt, avg(p) AS mp,
        var_pop(t) AS tt, var_pop(p) AS pp, covar_pop(t, p) AS tp,
        CASE WHEN tt * pp - tp * tp > 1e-12 * tt * pp THEN tt * pp - tp * tp END AS determinant,
        (covar_pop(y, t) * pp - covar_pop(y, p) * tp) / determinant AS temperature_slope,
        (covar_pop(y, p) * tt - covar_pop(y, t) * tp) / determinant AS precipitation_slope
    FROM targets
    GROUP BY product_category
)
SELECT
    product_category, observations,
    my - temperature_slope * mt - precipitation_slope * mp AS intercept,
    temperature_slope, precipitation_slope
FROM fits
