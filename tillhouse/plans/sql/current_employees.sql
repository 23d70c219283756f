-- The newest version of each key of the employees. DuckDB sorts nulls last.
SELECT * FROM typed_employees
QUALIFY 1 = row_number() OVER (PARTITION BY emply_id ORDER BY
    created_at DESC, batch_id DESC, stored.str_id DESC, emply_name DESC, emply_pstn DESC,
    run_id DESC, task_id DESC)
