SELECT upload_id, object_key, arrived_at, CAST(octet_length(file_bytes) AS BIGINT) AS size_bytes,
    first_value(upload_id) OVER same_bytes AS first_upload_id,
    first_value(object_key) OVER same_bytes = object_key AS has_same_key
FROM landing_files
WHERE octet_length(file_bytes) > 0
WINDOW same_bytes AS (PARTITION BY file_bytes ORDER BY arrived_at, upload_id)
QUALIFY upload_id <> first_upload_id
