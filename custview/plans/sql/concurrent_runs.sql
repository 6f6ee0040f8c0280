SELECT a.job_id, a.job_name, a.start_time, a.end_time, count(*) AS overlap_count,
    bool_or(a.status = 'SUCCESS' AND b.status = 'SUCCESS' AND b.start_time > a.start_time AND b.end_time < a.end_time)
        AS overwrote_newer
FROM run_entries a
JOIN run_entries b
    ON b.job_name = a.job_name AND b.job_id <> a.job_id AND a.start_time < b.end_time AND b.start_time < a.end_time
WHERE a.start_time < a.end_time AND b.start_time < b.end_time
GROUP BY ALL
