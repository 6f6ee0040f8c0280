WITH judged AS (
    SELECT p.*,
        (SELECT count(*) FROM labelled_feedback f WHERE f.customer_id = p.customer_id AND sentiment = 'Negative')
            AS negative_count
    FROM profiles p
    WHERE purchase_count > 0
    QUALIFY total_spend * count(*) OVER () > sum(total_spend) OVER ()
)
SELECT *, CASE
    WHEN avg_rating <= 2 AND 2 * negative_count > feedback_count THEN 'both'
    WHEN avg_rating <= 2 THEN 'rating'
    ELSE 'text' END AS evidence
FROM judged
WHERE avg_rating <= 2 OR 2 * negative_count > feedback_count
