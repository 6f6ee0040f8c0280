WITH rated AS (
    SELECT city, customer_id, rating, CASE WHEN row_number() OVER (PARTITION BY customer_id) = 1
        THEN avg(rating) OVER (PARTITION BY customer_id) END AS own_mean
    FROM curated_feedback JOIN curated_customers USING (customer_id)
)
SELECT grouping(city) = 1 AS is_total, coalesce(city, '') AS city, count(*) AS feedback_count,
    avg(rating) AS avg_rating, avg(own_mean) AS avg_customer_rating,
    count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5
FROM rated
GROUP BY ROLLUP (rated.city)
