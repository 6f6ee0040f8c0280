SELECT job_id, arg_max(job_name, write_id) AS job_name, arg_max(status, write_id) AS status,
    max(write_id) AS last_write_id, arg_max(start_time, write_id) AS start_time,
    arg_max(end_time, write_id) AS end_time,
    count(DISTINCT write_id) FILTER (run_events.status = 'FAILED') AS failure_notices
FROM run_events
GROUP BY job_id
