-- Each returned line with the customer's latest purchase of that product up to its time.
WITH sales AS (SELECT * FROM current_transactions WHERE trn_type = 'Sale')
SELECT
    r.trn_invc_id, r.trn_line, r.cstmr_id, r.trn_prd_id,
    s.trn_invc_id AS sale_invc_id, s.trn_line AS sale_line, s.trn_date AS sale_time,
    (r.trn_date::DATE - s.trn_date::DATE)::INTEGER AS days_to_return
FROM current_transactions AS r
LEFT JOIN sales AS s
    ON s.cstmr_id = r.cstmr_id AND s.trn_prd_id = r.trn_prd_id AND s.trn_date <= r.trn_date
WHERE r.trn_type = 'Return'
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.trn_invc_id, r.trn_line
    ORDER BY s.trn_date DESC, s.trn_invc_id DESC, s.trn_line DESC)
