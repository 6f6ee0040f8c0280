SELECT source_file, raw_id, customer_id, raw_amount, amount, product, raw_date, purchase_date, is_valid, reasons
FROM checked_purchases
