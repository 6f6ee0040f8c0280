SELECT metric_namespace, metric_name, window_start, sum(metric_value) AS total_value, count(*) AS points
FROM failure_points
GROUP BY metric_namespace, metric_name, window_start
HAVING total_value > 5
