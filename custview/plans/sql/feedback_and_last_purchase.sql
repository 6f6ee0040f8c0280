WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(feedback_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND feedback_date NOT LIKE '0000%'
        THEN try_cast(feedback_date AS DATE) END AS feedback_day
    FROM curated_feedback
)
SELECT f.customer_id, feedback, rating, feedback_day, product, amount, purchase_date,
    CAST(feedback_day - purchase_date AS INTEGER) AS days_since
FROM dated f
LEFT JOIN curated_purchases p ON p.customer_id = f.customer_id AND purchase_date <= feedback_day
QUALIFY row_number() OVER (PARTITION BY f.customer_id, feedback ORDER BY purchase_date DESC, amount DESC, product) = 1
