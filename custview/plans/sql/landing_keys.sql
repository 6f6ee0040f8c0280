SELECT object_key,
    CASE regexp_extract(object_key, '\.(xml|json|csv)$', 1)
        WHEN 'xml' THEN 'customers' WHEN 'json' THEN 'purchases' WHEN 'csv' THEN 'feedback' END AS feed,
    starts_with(object_key, 'raw/' || replace(feed, 'customers', 'customer_details') || '/') IS FALSE AS is_misplaced,
    CASE WHEN feed IS NOT NULL THEN 'validated/' || regexp_replace(object_key, '^raw/', '') END AS validated_key,
    CASE WHEN feed IS NOT NULL THEN 'error/' || regexp_replace(object_key, '^raw/', '') END AS error_key,
    count(*) AS upload_count, max(arrived_at) AS last_arrived_at,
    last(octet_length(file_bytes) ORDER BY arrived_at, upload_id) AS size_bytes
FROM landing_files
GROUP BY object_key
