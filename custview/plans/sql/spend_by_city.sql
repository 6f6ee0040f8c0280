SELECT grouping(city) = 1 AS is_total, coalesce(city, '') AS city,
    count(DISTINCT c.customer_id) AS customers, count(DISTINCT p.customer_id) AS buyers,
    count(amount) AS purchase_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_spend,
    100 * total_spend / (SELECT nullif(sum(amount), 0) FROM curated_purchases) AS spend_pct
FROM curated_customers c LEFT JOIN curated_purchases p ON p.customer_id = c.customer_id
GROUP BY ROLLUP (c.city)
