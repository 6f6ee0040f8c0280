WITH judged AS (
    SELECT l.sentiment AS actual, s.sentiment AS predicted, label_id
    FROM sentiment_labels l JOIN text_sentiments s USING (feedback)
    WHERE regexp_matches(feedback, '[^\t-\r\x85\pZ]')
), cells AS (
    SELECT actual, unnest(['Positive', 'Negative', 'Neutral', 'Unknown']) AS predicted
    FROM (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS actual)
)
SELECT actual, predicted, count(label_id) AS texts,
    texts / nullif(sum(texts) OVER (PARTITION BY actual), 0) AS share_of_actual,
    texts / nullif(sum(texts) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells LEFT JOIN judged USING (actual, predicted)
GROUP BY actual, predicted
