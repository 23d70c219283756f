-- The normalized customers as one batch.
SELECT * REPLACE ('customers_2024-05-15_00-00-00' AS batch_id) FROM normalized_customers
