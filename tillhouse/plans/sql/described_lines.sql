-- Every current line with its store, product and weather; an id is null if nothing matches it.
SELECT
    t.* EXCLUDE (stored),
    t.trn_date::DATE AS sale_day,
    date_trunc('month', t.trn_date)::DATE AS sale_month,
    s.str_id AS store_id, s.str_city AS store_city, s.str_cntry AS store_country, s.str_emply_num,
    CASE WHEN s.str_emply_num >= 50 THEN 'Large' WHEN s.str_emply_num >= 20 THEN 'Medium'
        ELSE 'Small' END AS store_tier,
    round(s.str_lat, 4) AS lat, round(s.str_lon, 4) AS lon,
    p.prd_id AS product_id, p.prd_ctgry AS product_category, p.prd_sub_ctgry, p.prd_cost,
    w.weather_date IS NOT NULL AS has_weather, w.temperature_avg, w.precipitation
FROM current_transactions AS t
LEFT JOIN current_stores AS s ON s.str_id = t.str_id
LEFT JOIN current_products AS p ON p.prd_id = t.trn_prd_id
LEFT JOIN snapshot_weather AS w ON w.weather_date = t.trn_date::DATE
    AND round(w.latitude, 4) = round(s.str_lat, 4) AND round(w.longitude, 4) = round(s.str_lon, 4)
