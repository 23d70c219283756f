-- The rules that each store's delivered lines break, and how often.
SELECT store_id, metric, sum(broken)::BIGINT AS violations, count(*) AS rows_seen
FROM line_violations UNPIVOT (broken FOR metric IN (COLUMNS(* EXCLUDE (store_id))))
GROUP BY store_id, metric
HAVING sum(broken) > 0
