WITH seen AS (
    SELECT unnest([1, 2]) AS attempt, customer_id, total_spend, feedback_count
    FROM earlier_profiles
    WHERE cut = TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 3, customer_id, total_spend, feedback_count FROM profiles
)
SELECT attempt, status, failed_stage, count(customer_id) AS table_rows,
    CAST(coalesce(sum(total_spend), 0) AS DECIMAL(28, 2)) AS table_spend,
    CAST(coalesce(sum(feedback_count), 0) AS BIGINT) AS table_feedback
FROM (VALUES (1, 'SUCCESS', NULL), (2, 'FAILED', 'publish'), (3, 'SUCCESS', NULL)) AS a (attempt, status, failed_stage)
LEFT JOIN seen USING (attempt)
GROUP BY attempt, status, failed_stage
