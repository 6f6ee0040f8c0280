-- Every purchase record, typed, with its faults.
WITH parts AS (
    SELECT customer_id AS raw_id, amount AS raw_amount, purchase_date AS raw_date,
        product, channel, source_file, arrived_at,
        regexp_extract(amount, '^[\t-\r\x85\pZ]*\+?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?[\t-\r\x85\pZ]*$',
            ['whole', 'fraction', 'exponent']) AS number,
        ltrim(number['whole'] || number['fraction'], '0') AS digits,
        -- How many of the digits count tenths of a cent or more.
        length(digits) - length(number['fraction']) + coalesce(try_cast(number['exponent'] AS DOUBLE), 0) + 3 AS places,
        CAST('0' || rpad(digits, CAST(least(greatest(places, 0), 20) AS INTEGER), '0') AS HUGEINT) AS mills
    FROM purchase_records
), typed AS (
    SELECT * EXCLUDE (number, digits, places, mills),
        CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN try_cast(raw_id AS BIGINT) END AS customer_id,
        CASE WHEN digits <> ''
            THEN try_cast(CAST((mills + 5) // 10 AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND raw_date NOT LIKE '0000%'
            THEN try_cast(raw_date AS DATE) END AS purchase_date
    FROM parts
)
SELECT *,
    concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'bad_id' END,
        CASE WHEN amount IS NULL THEN 'bad_amount' END,
        CASE WHEN regexp_matches(product, '[^\t-\r\x85\pZ]') IS NOT TRUE THEN 'bad_product' END,
        CASE WHEN purchase_date IS NULL THEN 'bad_date' END) AS reasons,
    reasons = '' AS is_valid
FROM typed
