-- Every distinct call with the lines of its reply.
SELECT call_id, called_at, batch_rows, CASE WHEN reply <> '' THEN string_split(reply, chr(10)) ELSE [] END AS lines
FROM (
    SELECT DISTINCT call_id, called_at, batch_rows,
        CASE WHEN json_valid(response_body) THEN response_body END AS body,
        CASE WHEN json_type(body, '$.text') = 'VARCHAR'
            THEN regexp_replace(body ->> '$.text', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END AS reply
    FROM scorer_calls
)
