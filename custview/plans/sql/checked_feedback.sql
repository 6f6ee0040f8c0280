-- Every feedback record, typed, with its faults.
SELECT *,
    concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'bad_id' END,
        CASE WHEN rating IS NULL THEN 'bad_rating' END,
        CASE WHEN regexp_matches(feedback, '[^\t-\r\x85\pZ]') IS NOT TRUE THEN 'bad_feedback' END) AS reasons,
    reasons = '' AS is_valid
FROM (
    SELECT customer_id AS raw_id, rating AS raw_rating, feedback, feedback_date, source_file, arrived_at,
        CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN try_cast(raw_id AS BIGINT) END AS customer_id,
        try_cast(regexp_extract(raw_rating, '^[\t-\r\x85\pZ]*\+?0*([1-5])[\t-\r\x85\pZ]*$', 1) AS INTEGER) AS rating
    FROM feedback_records
)
