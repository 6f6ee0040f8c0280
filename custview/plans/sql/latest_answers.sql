SELECT f.customer_id, f.feedback, coalesce(sentiment, 'Unknown') AS sentiment, call_id, call_id IS NULL AS needs_scoring
FROM curated_feedback f
LEFT JOIN trusted_answers a
    ON a.feedback = f.feedback
    AND regexp_full_match(a.customer_id, '[0-9]+') AND try_cast(a.customer_id AS BIGINT) = f.customer_id
QUALIFY row_number() OVER (
    PARTITION BY f.customer_id, f.feedback ORDER BY called_at DESC, call_id DESC, line_no DESC) = 1
