-- The checked records of all feeds, with their business key and the value in which copies may differ.
SELECT 'customers' AS feed, source_file, arrived_at, customer_id, is_valid, reasons,
    '' AS key_text, '' AS raw_date, [customer_name, city] AS version, CAST(NULL AS DECIMAL(18, 2)) AS amount
FROM checked_customers
UNION ALL
SELECT 'purchases', source_file, arrived_at, customer_id, is_valid, reasons, product, raw_date, [amount::TEXT], amount
FROM checked_purchases
UNION ALL
SELECT 'feedback', source_file, arrived_at, customer_id, is_valid, reasons, feedback, '', [rating::TEXT], NULL
FROM checked_feedback
