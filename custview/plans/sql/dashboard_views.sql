WITH facts AS (
    SELECT DISTINCT segment, customer_id, product, raw_date, amount FROM detail_rows
    UNION ALL BY NAME
    SELECT DISTINCT segment, customer_id, feedback, rating, sentiment FROM detail_rows
)
SELECT grouping(segment) = 1 AS is_total, coalesce(segment, '') AS segment,
    count(DISTINCT customer_id) AS customers, count(product) AS purchase_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_spend, avg(rating) AS avg_rating,
    count(*) FILTER (sentiment = 'Positive') AS positive_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count,
    count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'Unknown') AS unknown_count
FROM facts
GROUP BY ROLLUP (facts.segment)
