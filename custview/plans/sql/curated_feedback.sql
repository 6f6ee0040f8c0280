SELECT customer_id, feedback, rating, feedback_date
FROM checked_feedback
WHERE is_valid AND customer_id IN (SELECT customer_id FROM curated_customers)
QUALIFY row_number() OVER (PARTITION BY customer_id, feedback ORDER BY rating, feedback_date NULLS LAST) = 1
