WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY ended_at, job_id) AS run_no
    FROM timed_runs
    WHERE status IN ('SUCCESS', 'FAILED')
)
SELECT job_id, job_name, ended_at AS failed_at, failed_stage, error_message,
    run_no - coalesce(max(run_no) FILTER (status = 'SUCCESS') OVER (PARTITION BY job_name ORDER BY run_no), 0)
        AS streak,
    min(ended_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY job_name ORDER BY run_no DESC) AS recovered_at
FROM numbered
QUALIFY status = 'FAILED'
