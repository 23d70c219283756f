-- The periods in which each customer's values stood still.
WITH starts AS (
    SELECT * FROM customer_loads
    WHERE cstmr_id IS NOT NULL
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY cstmr_id ORDER BY created_at)
)
SELECT
    cstmr_id, cstmr_name, cstmr_email, cstmr_tel, cstmr_city, cstmr_cntry, cstmr_gender,
    cstmr_birthdate, cstmr_job_title,
    (row_number() OVER periods)::INTEGER AS version_no,
    created_at AS valid_from,
    lead(created_at) OVER periods AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY cstmr_id ORDER BY created_at)
