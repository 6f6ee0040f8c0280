-- The usable points of both failure metrics, with their five-minute window.
SELECT *, timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', measured_at))) AS window_start
FROM metric_points
WHERE metric_name IN ('LambdaValidationFailures', 'Errors') AND isfinite(metric_value)
