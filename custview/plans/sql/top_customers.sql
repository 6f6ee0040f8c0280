WITH favourites AS (
    SELECT customer_id, product AS top_product
    FROM curated_purchases
    GROUP BY customer_id, product
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, product) = 1
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS spend_rank, *
FROM profiles JOIN favourites USING (customer_id)
QUALIFY spend_rank <= 100
