SELECT customer_id, customer_name, city, total_spend, coalesce(bought, 0) AS purchase_count, last_purchase_date,
    avg_rating, coalesce(said, 0) AS feedback_count
FROM curated_customers
LEFT JOIN (
    SELECT customer_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend, count(*) AS bought,
        max(purchase_date) AS last_purchase_date
    FROM curated_purchases
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, avg(rating) AS avg_rating, count(*) AS said FROM curated_feedback GROUP BY customer_id
) USING (customer_id)
