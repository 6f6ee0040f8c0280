-- The word list's label for every distinct text.
WITH texts AS (
    SELECT feedback FROM feedback_records UNION SELECT feedback FROM sentiment_labels
), weights AS (
    SELECT feedback, sum(weight) AS weight
    FROM (SELECT feedback, unnest(regexp_extract_all(lower(feedback), '\pL+')) AS term FROM texts)
    JOIN sentiment_lexicon USING (term)
    GROUP BY feedback
)
SELECT feedback, CASE
    WHEN weight > 0 THEN 'Positive' WHEN weight < 0 THEN 'Negative' WHEN weight = 0 THEN 'Neutral'
    ELSE 'Unknown' END AS sentiment
FROM texts LEFT JOIN weights USING (feedback)
