-- The current customers, and what a merge of the loads since March did to each.
WITH states AS (
    SELECT
        cstmr_id,
        arg_max(attributes, created_at) FILTER (created_at < TIMESTAMP '2024-03-01') AS before,
        arg_max(attributes, created_at) FILTER (created_at >= TIMESTAMP '2024-03-01') AS after
    FROM customer_loads
    GROUP BY cstmr_id
)
SELECT
    c.* EXCLUDE (stored),
    CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'untouched'
        WHEN before = after THEN 'unchanged' ELSE 'update' END AS merge_action
FROM current_customers AS c
JOIN states ON states.cstmr_id IS NOT DISTINCT FROM c.cstmr_id
