-- Every customer record, typed, with its faults.
SELECT *, reasons = '' AS is_valid
FROM (
    SELECT * EXCLUDE (customer_id, digits, number), customer_id AS raw_id, number AS customer_id,
        concat_ws(',',
            CASE WHEN number IS NULL THEN 'bad_id' END,
            CASE WHEN regexp_matches(customer_name, '[^\t-\r\x85\pZ]') IS NOT TRUE THEN 'bad_name' END,
            CASE WHEN regexp_matches(city, '[^\t-\r\x85\pZ]') IS NOT TRUE THEN 'bad_city' END) AS reasons
    FROM (
        SELECT *, regexp_extract(customer_id, '^[\t-\r\x85\pZ]*([0-9]+)[\t-\r\x85\pZ]*$', 1) AS digits,
            try_cast(digits AS BIGINT) AS number
        FROM customer_records
    )
)
