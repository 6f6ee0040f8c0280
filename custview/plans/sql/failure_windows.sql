SELECT metric_namespace, metric_name, window_start,
    coalesce(sum(metric_value) FILTER (NOT is_late), 0) AS on_time_total,
    coalesce(sum(metric_value) FILTER (is_late), 0) AS late_total,
    count(*) FILTER (is_late) AS late_points,
    on_time_total > 5 AS in_alarm,
    NOT in_alarm AND on_time_total + late_total > 5 AS missed_alarm
FROM (SELECT *, received_at > window_start + INTERVAL 15 MINUTE AS is_late FROM failure_points)
GROUP BY metric_namespace, metric_name, window_start
