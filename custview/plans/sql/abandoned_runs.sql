SELECT job_id, job_name, started_at, waited // 60000000 AS stuck_minutes, superseded_by,
    superseded_by IS NULL AS needs_restart
FROM (
    SELECT *, (SELECT epoch_us(max(received_at)) FROM run_events) - epoch_us(started_at) AS waited, (
        SELECT first(s.job_id ORDER BY s.started_at, s.job_id) FROM timed_runs s
        WHERE s.job_name = r.job_name AND s.status = 'SUCCESS' AND s.started_at > r.started_at) AS superseded_by
    FROM timed_runs r
    WHERE status = 'RUNNING'
)
WHERE waited > 7200000000
