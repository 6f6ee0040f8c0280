SELECT feed, customer_id, key_text, raw_date, count(*) AS copies, count(DISTINCT version) AS versions
FROM checked_records
WHERE is_valid
GROUP BY feed, customer_id, key_text, raw_date
HAVING versions > 1
