WITH cells AS (
    SELECT CAST(range AS INTEGER) AS rating, unnest(['Positive', 'Negative', 'Neutral', 'Unknown']) AS sentiment
    FROM range(6)
)
SELECT c.rating, c.sentiment, count(customer_id) AS feedback_count, count(DISTINCT customer_id) AS customers,
    100 * feedback_count / greatest(sum(feedback_count) OVER (PARTITION BY c.rating), 1) AS share_pct
FROM cells c LEFT JOIN labelled_feedback f ON f.sentiment = c.sentiment AND c.rating IN (f.rating, 0)
GROUP BY c.rating, c.sentiment
