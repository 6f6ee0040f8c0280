SELECT source_file, raw_id, customer_id, customer_name, city, is_valid, reasons
FROM checked_customers
