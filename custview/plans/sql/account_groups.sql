-- Each id spreads to the greater ids that it is linked with; the least that reaches a customer names the group.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'email ' || nullif(lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
    FROM checked_customers
    WHERE is_valid
), holders AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS least_holder
    FROM contacts
    WHERE contact IS NOT NULL
), links (one, other) AS (
    SELECT customer_id, least_holder FROM holders
    UNION
    SELECT least_holder, customer_id FROM holders
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM curated_customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
