-- Scores from 1 to 5 for recency, frequency and net spending, within each currency.
WITH figures AS (
    SELECT
        cstmr_id, trn_crncy AS currency,
        max(trn_date::DATE) FILTER (trn_type = 'Sale') AS last_sale_day,
        count(DISTINCT trn_invc_id) FILTER (trn_type = 'Sale') AS invoices,
        coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS net_spend
    FROM current_transactions
    WHERE cstmr_id IS NOT NULL AND trn_invc_id IS NOT NULL AND trn_crncy IS NOT NULL
        AND trn_date IS NOT NULL
    GROUP BY ALL
    HAVING invoices > 0
)
SELECT *,
    (1 + 5 * (rank() OVER (peers ORDER BY last_sale_day) - 1) // count(*) OVER peers)::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY invoices) - 1) // count(*) OVER peers)::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY net_spend) - 1) // count(*) OVER peers)::INTEGER
        AS spend_score
FROM figures
WINDOW peers AS (PARTITION BY currency)
