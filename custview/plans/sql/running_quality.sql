SELECT arrived_at, count(*) AS new_rows,
    CAST(sum(count(*) FILTER (is_valid)) OVER (ORDER BY arrived_at) AS BIGINT) AS total_valid,
    CAST(sum(count(*) FILTER (NOT is_valid)) OVER (ORDER BY arrived_at) AS BIGINT) AS total_invalid,
    100 * total_valid / (total_valid + total_invalid) AS dq_score,
    total_valid > 0 AS should_run
FROM checked_records
GROUP BY arrived_at
