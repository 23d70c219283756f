-- The newest version of each key of the customers. DuckDB sorts nulls last.
SELECT * FROM typed_customers
QUALIFY 1 = row_number() OVER (PARTITION BY cstmr_id ORDER BY
    created_at DESC, batch_id DESC, cstmr_name DESC, cstmr_email DESC, cstmr_tel DESC,
    cstmr_city DESC, cstmr_cntry DESC, cstmr_gender DESC, stored.cstmr_birthdate DESC,
    cstmr_job_title DESC, run_id DESC, task_id DESC)
