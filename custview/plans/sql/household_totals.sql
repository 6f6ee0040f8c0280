WITH ratings AS (
    SELECT group_id, avg(rating) AS mean_rating
    FROM curated_feedback JOIN account_groups USING (customer_id)
    GROUP BY group_id
)
SELECT group_id, count(*) AS accounts, count(DISTINCT city) AS cities,
    CAST(sum(total_spend) AS DECIMAL(28, 2)) AS total_spend, CAST(sum(purchase_count) AS BIGINT) AS purchase_count,
    max(last_purchase_date) AS last_purchase_date, any_value(mean_rating) AS avg_rating,
    CAST(sum(feedback_count) AS BIGINT) AS feedback_count
FROM profiles
JOIN account_groups USING (customer_id)
LEFT JOIN ratings USING (group_id)
GROUP BY group_id
