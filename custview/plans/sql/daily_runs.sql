SELECT job_name, CAST(timezone('UTC', started_at) AS DATE) AS run_day, count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
    runs - succeeded - failed AS unfinished,
    avg(seconds) FILTER (seconds >= 0) AS avg_seconds, max(seconds) FILTER (seconds >= 0) AS max_seconds,
    avg(dq_score) FILTER (isfinite(dq_score)) AS avg_dq_score, max(record_count) AS max_record_count
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds FROM timed_runs)
GROUP BY job_name, run_day
