SELECT customer_id, feedback, rating, sentiment FROM curated_feedback JOIN text_sentiments USING (feedback)
