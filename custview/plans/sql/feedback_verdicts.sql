SELECT source_file, raw_id, customer_id, raw_rating, rating, feedback, is_valid, reasons
FROM checked_feedback
