SELECT customer_id, CASE
        WHEN purchase_count = 0 THEN 'no_purchases'
        WHEN feedback_count = 0 THEN 'no_feedback'
        WHEN email IS NULL OR phone IS NULL OR segment IS NULL THEN 'incomplete_profile'
        WHEN published IS NULL THEN 'incomplete_details'
        ELSE 'published' END AS outcome,
    purchase_count, feedback_count, coalesce(published, 0) AS golden_rows,
    CAST(coalesce(total_spend, 0) AS DECIMAL(28, 2)) AS true_spend,
    CAST(coalesce(spend, 0) AS DECIMAL(28, 2)) AS detail_spend
FROM curated_customers
JOIN profiles USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS published, sum(amount) AS spend FROM detail_rows GROUP BY customer_id
) USING (customer_id)
