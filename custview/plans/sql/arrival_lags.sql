WITH firsts AS (
    SELECT CAST(timezone('UTC', min(arrived_at)) AS DATE) AS day, CAST(day - purchase_date AS INTEGER) AS lag
    FROM checked_purchases
    WHERE is_valid
    GROUP BY customer_id, product, raw_date, purchase_date
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS purchases,
    count(*) FILTER (lag < 0) AS future_dated,
    count(*) FILTER (lag > 7) AS over_week_late,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM firsts
GROUP BY month_start
