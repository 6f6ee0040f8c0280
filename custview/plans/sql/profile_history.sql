-- Each version of a customer's profile, with the purchases made under it.
WITH arrivals AS (
    SELECT customer_id, arrived_at, customer_name, city, email, phone, segment,
        [customer_name, city, email, phone, segment] AS fields
    FROM checked_customers
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, arrived_at
        ORDER BY customer_name, city, email NULLS LAST, phone NULLS LAST, segment NULLS LAST) = 1
), openings AS (
    SELECT * FROM arrivals
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY customer_id ORDER BY arrived_at)
), versions AS (
    SELECT customer_id, CAST(row_number() OVER by_arrival AS INTEGER) AS version_no,
        customer_name, city, email, phone, segment, arrived_at AS valid_from, lead(arrived_at) OVER by_arrival AS valid_to
    FROM openings
    WINDOW by_arrival AS (PARTITION BY customer_id ORDER BY arrived_at)
)
SELECT v.*, count(p.amount) AS purchase_count, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28, 2)) AS total_spend
FROM versions v
LEFT JOIN curated_purchases p ON p.customer_id = v.customer_id
    AND (v.version_no = 1 OR p.purchase_date >= CAST(v.valid_from AS DATE))
    AND (v.valid_to IS NULL OR p.purchase_date < CAST(v.valid_to AS DATE))
GROUP BY ALL
