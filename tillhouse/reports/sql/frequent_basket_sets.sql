-- Every frequent set of sub-categories, grown one at a time along with the baskets that hold it.
WITH RECURSIVE contents AS (
    SELECT DISTINCT trn_invc_id AS basket, prd_sub_ctgry AS item
    FROM described_lines
    WHERE trn_type = 'Sale' AND trn_invc_id IS NOT NULL AND prd_sub_ctgry IS NOT NULL
), items AS (
    SELECT item, list(basket) AS holders, (SELECT count(DISTINCT basket) FROM contents) AS n
    FROM contents
    GROUP BY item
), grown (sub_categories, holders, n) AS (
    SELECT [item], holders, n FROM items
    UNION ALL
    SELECT list_append(g.sub_categories, i.item), list_intersect(g.holders, i.holders), g.n
    FROM grown AS g
    JOIN items AS i ON i.item > g.sub_categories[-1]
    WHERE len(g.holders) >= 5 AND len(g.holders) * 1000 >= g.n
)
SELECT
    sub_categories, len(sub_categories)::INTEGER AS set_size, len(holders) AS baskets,
    len(holders) / n AS support
FROM grown
WHERE len(holders) >= 5 AND len(holders) * 1000 >= n
