SELECT p.*, CASE
    WHEN e.customer_id IS NULL THEN 'inserted'
    WHEN p.customer_name = e.customer_name AND p.city = e.city
        AND p.purchase_count = e.purchase_count AND p.feedback_count = e.feedback_count
        AND p.total_spend IS NOT DISTINCT FROM e.total_spend
        AND p.last_purchase_date IS NOT DISTINCT FROM e.last_purchase_date
        AND p.avg_rating IS NOT DISTINCT FROM e.avg_rating THEN 'unchanged'
    ELSE 'updated' END AS change_type
FROM profiles p
LEFT JOIN earlier_profiles e ON e.customer_id = p.customer_id AND e.cut = TIMESTAMPTZ '2024-12-01 00:00:00+00'
