SELECT customer_id, product, raw_date, amount, arrived_at,
    CASE
        WHEN known_at <= arrived_at THEN 'matched'
        WHEN known_at <= arrived_at + INTERVAL 168 HOUR THEN 'released'
        ELSE 'orphan' END AS outcome,
    CASE WHEN outcome <> 'orphan' THEN greatest(known_at, arrived_at) END AS available_at
FROM checked_purchases
LEFT JOIN (
    SELECT customer_id, min(arrived_at) AS known_at FROM checked_customers WHERE is_valid GROUP BY customer_id
) USING (customer_id)
WHERE is_valid
