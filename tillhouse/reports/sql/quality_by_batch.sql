-- Incomplete rows, discounts out of range and repeated keys in each delivered batch.
WITH flagged AS (
    SELECT
        batch_id,
        [stored.trn_invc_id, stored.trn_line] AS line_key,
        list_bool_or([coalesce(v, '') = '' FOR v IN [
            stored.trn_invc_id, stored.trn_line, stored.cstmr_id, stored.trn_prd_id,
            stored.trn_unit_prc, stored.trn_qty, stored.trn_date, stored.trn_dscnt
        ]]) AS incomplete,
        wide_discount NOT BETWEEN 0 AND 1 AS out_of_range
    FROM typed_deliveries
)
SELECT
    batch_id,
    count(*) AS row_count,
    count(*) FILTER (incomplete) AS incomplete_rows,
    count(*) FILTER (out_of_range) AS out_of_range_rows,
    count(*) - count(DISTINCT line_key) AS surplus_keys,
    count(*) FILTER (incomplete OR out_of_range) / count(*) AS bad_share,
    incomplete_rows + out_of_range_rows + surplus_keys = 0 AS passed
FROM flagged
GROUP BY batch_id
