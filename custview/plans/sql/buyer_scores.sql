SELECT customer_id, last_purchase_date, purchase_count, total_spend,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM profiles
WHERE purchase_count > 0
