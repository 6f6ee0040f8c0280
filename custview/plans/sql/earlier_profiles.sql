-- The profiles as they were on two days of the year, from the records that had arrived before each.
WITH cuts (cut) AS (VALUES (TIMESTAMPTZ '2024-07-01 00:00:00+00'), (TIMESTAMPTZ '2024-12-01 00:00:00+00')),
people AS (
    SELECT cut, customer_id, customer_name, city
    FROM checked_customers JOIN cuts ON is_valid AND arrived_at < cut
    QUALIFY row_number() OVER (PARTITION BY cut, customer_id ORDER BY customer_name, city) = 1
), purchases AS (
    SELECT cut, customer_id, purchase_date, min(amount) AS amount
    FROM checked_purchases JOIN cuts ON is_valid AND arrived_at < cut
    GROUP BY cut, customer_id, product, raw_date, purchase_date
), ratings AS (
    SELECT cut, customer_id, min(rating) AS rating
    FROM checked_feedback JOIN cuts ON is_valid AND arrived_at < cut
    GROUP BY cut, customer_id, feedback
)
SELECT people.*, total_spend, coalesce(bought, 0) AS purchase_count, last_purchase_date,
    avg_rating, coalesce(said, 0) AS feedback_count
FROM people
LEFT JOIN (
    SELECT cut, customer_id, sum(amount) AS total_spend, count(*) AS bought, max(purchase_date) AS last_purchase_date
    FROM purchases
    GROUP BY ALL
) USING (cut, customer_id)
LEFT JOIN (
    SELECT cut, customer_id, avg(rating) AS avg_rating, count(*) AS said FROM ratings GROUP BY ALL
) USING (cut, customer_id)
