SELECT 'golden' AS job_name, 'SUCCESS' AS status,
    (SELECT kept_count FROM record_fates WHERE feed = 'all') AS record_count,
    dq_score, invalid_count AS error_count,
    (SELECT count(*) FROM detail_rows) AS published_rows
FROM quality_by_feed
WHERE feed = 'all' AND has_valid
