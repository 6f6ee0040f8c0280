WITH months AS (
    SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, count(*) AS purchase_count,
        count(DISTINCT customer_id) AS buyers, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend
    FROM curated_purchases
    GROUP BY month_start
)
SELECT m.*, CAST(sum(m.total_spend) OVER (ORDER BY m.month_start) AS DECIMAL(28, 2)) AS running_spend,
    CAST(m.total_spend - earlier.total_spend AS DECIMAL(28, 2)) AS spend_change
FROM months m LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start
