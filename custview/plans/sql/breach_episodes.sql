WITH breaches AS (
    SELECT alarm_name, metric_namespace, period_seconds, floor(epoch(measured_at) / period_seconds) AS period,
        CASE statistic
            WHEN 'Sum' THEN sum(metric_value)
            WHEN 'Average' THEN avg(metric_value)
            WHEN 'Maximum' THEN max(metric_value) END AS value
    FROM metric_points JOIN alarm_rules USING (metric_name)
    WHERE isfinite(metric_value) AND period_seconds >= 1 AND NOT isnan(threshold)
    GROUP BY alarm_name, metric_namespace, period_seconds, period, statistic, threshold
    HAVING value > threshold
)
SELECT alarm_name, metric_namespace, to_timestamp(min(period) * period_seconds) AS started_at,
    to_timestamp((max(period) + 1) * period_seconds) AS ended_at, count(*) AS periods, max(value) AS peak_value
FROM (
    SELECT *, period - row_number() OVER (PARTITION BY alarm_name, metric_namespace ORDER BY period) AS episode
    FROM breaches
)
GROUP BY alarm_name, metric_namespace, period_seconds, episode
