WITH pauses AS (
    SELECT feed, arrived_at AS silent_since,
        lead(arrived_at) OVER (PARTITION BY feed ORDER BY arrived_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(arrived_at) OVER ())) - epoch_us(arrived_at) AS micros
    FROM checked_records
)
SELECT feed, silent_since, resumed_at, micros // 60000000 AS silent_minutes
FROM pauses
WHERE micros > 7200000000
