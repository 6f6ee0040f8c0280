SELECT product, CAST(sum(spend) AS DECIMAL(28, 2)) AS total_spend, count(*) AS buyers,
    count(avg_rating) AS rated_buyers, avg(avg_rating) AS avg_buyer_rating
FROM (SELECT product, customer_id, sum(amount) AS spend FROM curated_purchases GROUP BY ALL)
JOIN profiles USING (customer_id)
GROUP BY product
