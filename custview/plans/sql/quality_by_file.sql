SELECT feed, source_file, max(arrived_at) AS arrived_at,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS error_count,
    100 * valid_count / count(*) AS dq_score,
    CASE WHEN valid_count > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    CASE WHEN valid_count > 0 THEN 'validated/' || regexp_replace(source_file, '^raw/', '') END AS validated_path
FROM checked_records
GROUP BY feed, source_file
