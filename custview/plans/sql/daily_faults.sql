WITH dated AS (
    SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day,
        count(*) OVER (PARTITION BY feed, arrival_day) AS days_rows
    FROM checked_records
)
SELECT feed, arrival_day, reason, count(*) AS failed_rows,
    count(*) FILTER (reasons = reason) AS sole_fault_rows,
    count(DISTINCT source_file) AS files,
    100 * count(*) / days_rows AS failure_pct
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM dated WHERE NOT is_valid)
GROUP BY feed, arrival_day, reason, days_rows
