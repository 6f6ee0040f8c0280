SELECT customer_id, customer_name, city, email, phone, segment
FROM checked_customers
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_name, city, email NULLS LAST, phone NULLS LAST, segment NULLS LAST) = 1
