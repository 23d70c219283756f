-- The customers that the cleaning stream stages, but for the time of their append.
SELECT * REPLACE (cstmr_birthdate::VARCHAR AS cstmr_birthdate),
    'manual' AS run_id, 'manual_task' AS task_id
FROM normalized_customers
WHERE batch_id <> ''
