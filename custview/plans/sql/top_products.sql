SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, product) AS INTEGER) AS spend_rank,
    product, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend, count(*) AS purchase_count,
    count(DISTINCT customer_id) AS buyers
FROM curated_purchases JOIN curated_customers USING (customer_id)
GROUP BY city, product
QUALIFY spend_rank <= 10
