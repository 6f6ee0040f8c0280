SELECT names.feed,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    100 * valid_count / greatest(valid_count + invalid_count, 1) AS dq_score,
    valid_count > 0 AS has_valid
FROM (VALUES ('customers'), ('purchases'), ('feedback'), ('all')) AS names (feed)
LEFT JOIN checked_records r ON names.feed IN (r.feed, 'all')
GROUP BY names.feed
