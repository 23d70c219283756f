-- Each distinct combination of a line's business values once.
SELECT DISTINCT * EXCLUDE (created_at, batch_id, run_id, task_id) FROM stg_transactions
