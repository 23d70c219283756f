-- The product pairs that share at least three baskets, with their lift.
WITH contents AS (
    SELECT DISTINCT trn_invc_id AS basket, trn_prd_id AS product
    FROM current_transactions
    WHERE trn_type = 'Sale' AND trn_invc_id IS NOT NULL AND trn_prd_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM contents
)
SELECT
    a.product AS product_a, b.product AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 3
