WITH fates AS (
    SELECT feed, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY feed, is_valid, customer_id, key_text, raw_date) > 1 THEN 'duplicate'
        WHEN customer_id NOT IN (SELECT customer_id FROM curated_customers) THEN 'orphan'
        ELSE 'kept' END AS fate
    FROM checked_records
)
SELECT names.feed, count(fate) AS raw_count,
    count(*) FILTER (fate = 'invalid') AS invalid_count,
    count(*) FILTER (fate = 'duplicate') AS duplicate_count,
    count(*) FILTER (fate = 'orphan') AS orphan_count,
    count(*) FILTER (fate = 'kept') AS kept_count
FROM (VALUES ('customers'), ('purchases'), ('feedback'), ('all')) AS names (feed)
LEFT JOIN fates ON names.feed IN (fates.feed, 'all')
GROUP BY names.feed
