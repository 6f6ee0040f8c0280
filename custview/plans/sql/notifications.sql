SELECT 'metric' AS source, alarm_name AS rule_name, metric_namespace AS subject,
    started_at + to_seconds(period_seconds) AS raised_at
FROM breach_episodes JOIN alarm_rules USING (alarm_name)
UNION ALL
SELECT 'run', 'job_failed', job_id, ended_at FROM timed_runs WHERE status = 'FAILED'
UNION ALL
SELECT 'run', 'publish_failed', job_id, ended_at FROM timed_runs WHERE status = 'FAILED' AND failed_stage = 'publish'
UNION ALL
SELECT 'run', 'low_quality', job_id, ended_at FROM timed_runs WHERE dq_score < 90
