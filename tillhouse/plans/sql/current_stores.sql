-- The newest version of each key of the stores. DuckDB sorts nulls last.
SELECT * FROM typed_stores
QUALIFY 1 = row_number() OVER (PARTITION BY str_id ORDER BY
    created_at DESC, batch_id DESC, str_cntry DESC, str_city DESC, str_name DESC,
    stored.str_emply_num DESC, str_zip_cd DESC, stored.str_lat DESC, stored.str_lon DESC,
    run_id DESC, task_id DESC)
