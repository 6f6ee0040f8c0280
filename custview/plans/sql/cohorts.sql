WITH dated AS (
    SELECT *, CAST(date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM curated_purchases
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, purchase_date) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, 100 * active_customers / cohort_size AS retention_pct,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
