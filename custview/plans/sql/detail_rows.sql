-- The detail rows in which no optional field is missing.
SELECT *
FROM detail_rows_with_gaps
WHERE email IS NOT NULL AND phone IS NOT NULL AND segment IS NOT NULL
    AND channel IS NOT NULL AND feedback_date IS NOT NULL
