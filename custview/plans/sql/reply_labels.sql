SELECT call_id, CAST(line_no AS INTEGER) AS line_no, entry.customer_id, entry.feedback, lines[line_no] AS reply_line,
    CASE
        WHEN contains(lower(reply_line), 'positive') THEN 'Positive'
        WHEN contains(lower(reply_line), 'negative') THEN 'Negative'
        WHEN contains(lower(reply_line), 'neutral') THEN 'Neutral'
        ELSE 'Unknown' END AS sentiment
FROM (SELECT *, unnest(batch_rows) AS entry, generate_subscripts(batch_rows, 1) AS line_no FROM split_replies)
