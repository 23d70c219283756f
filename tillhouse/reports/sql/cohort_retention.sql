-- How many of each month's new customers buy in each later month.
WITH active AS (
    SELECT DISTINCT
        cstmr_id, sale_month, min(sale_month) OVER (PARTITION BY cstmr_id) AS cohort_month
    FROM described_lines
    WHERE trn_type = 'Sale' AND cstmr_id IS NOT NULL AND sale_day IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT cstmr_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sale_month)::INTEGER AS months_since,
    count(*) AS active_customers,
    cohort_size,
    count(*) / cohort_size AS retention
FROM active
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
