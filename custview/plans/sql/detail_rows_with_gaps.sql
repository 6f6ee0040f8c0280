-- Every purchase of a known customer with every feedback of theirs.
SELECT customer_id, c.customer_name, c.city, email, phone, segment, product, amount, raw_date, purchase_date, channel,
    rating, feedback, feedback_date, total_spend, purchase_count, last_purchase_date, avg_rating, feedback_count,
    sentiment
FROM curated_customers c
JOIN curated_purchases USING (customer_id)
JOIN curated_feedback USING (customer_id)
JOIN profiles USING (customer_id)
JOIN text_sentiments USING (feedback)
