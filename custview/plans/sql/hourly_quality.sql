SELECT feed, timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS hour_start,
    count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count,
    100 * valid_count / count(*) AS dq_score, 10 * invalid_count > count(*) AS in_alarm
FROM checked_records
GROUP BY feed, hour_start
