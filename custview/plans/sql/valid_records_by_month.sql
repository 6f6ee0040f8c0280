SELECT feed, CAST(date_trunc('month', timezone('UTC', arrived_at)) AS DATE) AS month_start,
    count(*) AS record_count, count(DISTINCT source_file) AS source_files, count(DISTINCT customer_id) AS customers,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM checked_records
WHERE is_valid
GROUP BY feed, month_start
