SELECT call_id, called_at,
    CAST(coalesce(len(batch_rows), 0) AS INTEGER) AS sent_rows,
    CAST(len(lines) AS INTEGER) AS reply_lines,
    (SELECT count(*)::INTEGER FROM reply_labels l WHERE l.call_id = c.call_id AND sentiment = 'Unknown')
        AS unknown_rows,
    CASE
        WHEN sent_rows = 0 THEN 'no_request'
        WHEN reply_lines = 0 THEN 'no_reply'
        WHEN reply_lines < sent_rows THEN 'short'
        WHEN reply_lines > sent_rows THEN 'long'
        ELSE 'aligned' END AS outcome
FROM split_replies c
