-- Units sold and returned for every size that a product lists or was traded in.
WITH offered AS (
    SELECT DISTINCT prd_id AS product_id, trim(piece, E' \t\r\n') AS size_label
    FROM (SELECT prd_id, unnest(string_split(prd_sizes, '|')) AS piece FROM current_products)
    WHERE prd_id IS NOT NULL AND size_label <> ''
), traded AS (
    SELECT
        product_id, nullif(trim(trn_size, E' \t\r\n'), '') AS size_label,
        sum(trn_qty) FILTER (trn_type = 'Sale') AS sold,
        sum(trn_qty) FILTER (trn_type = 'Return') AS returned
    FROM described_lines
    WHERE product_id IS NOT NULL AND trn_type IN ('Sale', 'Return')
    GROUP BY ALL
)
SELECT
    coalesce(o.product_id, t.product_id) AS product_id,
    coalesce(o.size_label, t.size_label) AS size_label,
    o.product_id IS NOT NULL AS listed,
    coalesce(sold, 0)::BIGINT AS units_sold,
    coalesce(returned, 0)::BIGINT AS units_returned,
    CASE WHEN sold > 0 THEN units_returned / units_sold END AS return_rate
FROM offered AS o
FULL JOIN traded AS t ON t.product_id = o.product_id AND t.size_label = o.size_label
