SELECT customer_id, product, raw_date, purchase_date, amount, channel
FROM checked_purchases
WHERE is_valid AND customer_id IN (SELECT customer_id FROM curated_customers)
QUALIFY row_number() OVER (PARTITION BY customer_id, product, raw_date ORDER BY amount, channel NULLS LAST) = 1
