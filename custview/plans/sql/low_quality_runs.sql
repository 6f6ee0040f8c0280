SELECT job_id, job_name, status, error_count, 100 - dq_score AS failure_pct,
    avg(100 - dq_score) OVER (
        PARTITION BY job_name ORDER BY started_at, job_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    ) AS usual_failure_pct
FROM timed_runs
WHERE isfinite(dq_score)
QUALIFY dq_score < 90
