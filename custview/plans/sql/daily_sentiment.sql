SELECT arrival_day, sentiment, count(*) AS feedback_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS share_pct
FROM (
    SELECT DISTINCT customer_id, feedback, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day
    FROM checked_feedback
    WHERE is_valid
)
JOIN text_sentiments USING (feedback)
GROUP BY arrival_day, sentiment
