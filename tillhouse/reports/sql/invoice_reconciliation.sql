-- Invoices with missing or mispriced lines, or a total that doesn't add up.
SELECT
    trn_invc_id,
    count(*) AS line_count,
    coalesce(sum(trn_line_ttl), 0)::DECIMAL(20, 2) AS lines_total,
    max(trn_invc_ttl) AS stated_total,
    count(DISTINCT trn_invc_ttl) AS stated_variants,
    greatest(max(trn_line), 0) - count(DISTINCT trn_line) FILTER (trn_line > 0) AS missing_lines,
    count(*) FILTER (
        abs(abs(trn_line_ttl) - abs(trn_unit_prc::DECIMAL(20, 2) * trn_qty * (1 - trn_dscnt)))
            > 0.01
    ) AS mispriced_lines
FROM current_transactions
WHERE trn_invc_id IS NOT NULL
GROUP BY trn_invc_id
HAVING stated_variants <> 1 OR stated_total <> lines_total OR missing_lines + mispriced_lines > 0
