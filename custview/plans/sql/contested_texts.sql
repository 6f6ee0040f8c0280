SELECT feedback,
    count(*) FILTER (sentiment = 'Positive') AS positive_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count,
    count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
    CASE greatest(positive_count, negative_count, neutral_count)
        WHEN positive_count THEN 'Positive' WHEN negative_count THEN 'Negative' ELSE 'Neutral' END AS majority,
    greatest(positive_count, negative_count, neutral_count) / count(*) AS agreement
FROM trusted_answers
WHERE feedback IS NOT NULL
GROUP BY feedback
HAVING count(DISTINCT sentiment) > 1
