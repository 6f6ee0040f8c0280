WITH orphans AS (
    SELECT feed, customer_id, min(amount) AS amount, min(arrived_at) AS arrived_at
    FROM checked_records
    WHERE is_valid AND customer_id NOT IN (SELECT customer_id FROM curated_customers)
    GROUP BY feed, customer_id, key_text, raw_date
)
SELECT customer_id,
    CASE WHEN customer_id IN (SELECT customer_id FROM checked_customers)
        THEN 'profile_rejected' ELSE 'profile_missing' END AS cause,
    count(*) FILTER (feed = 'purchases') AS purchase_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS lost_spend,
    count(*) FILTER (feed = 'feedback') AS feedback_count,
    min(arrived_at) AS first_seen_at
FROM orphans
GROUP BY customer_id
