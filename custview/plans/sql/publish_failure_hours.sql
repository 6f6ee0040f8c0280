SELECT *, (
    SELECT max(ended_at) FROM timed_runs r
    WHERE r.job_name = hours.job_name AND status = 'SUCCESS' AND ended_at < first_failed_at) AS last_success_at
FROM (
    SELECT job_name, timezone('UTC', date_trunc('hour', timezone('UTC', ended_at))) AS hour_start,
        count(*) AS failures, min(ended_at) AS first_failed_at
    FROM timed_runs
    WHERE status = 'FAILED' AND failed_stage = 'publish'
    GROUP BY job_name, hour_start
) AS hours
