-- arg_max passes over the rows in which its value is null.
SELECT job_id, arg_max(job_name, write_id) AS job_name, arg_max(status, write_id) AS status,
    arg_max(start_time, write_id) AS start_time, arg_max(end_time, write_id) AS end_time,
    arg_max(record_count, write_id) AS record_count, arg_max(dq_score, write_id) AS dq_score,
    arg_max(error_count, write_id) AS error_count, arg_max(input_paths, write_id) AS input_paths,
    arg_max(failed_stage, write_id) AS failed_stage, arg_max(error_message, write_id) AS error_message,
    count(DISTINCT write_id) AS write_count, max(received_at) AS updated_at
FROM run_events
GROUP BY job_id
