-- The stored rows that have a word with a polarity.
SELECT platform, row_id, count(*) AS scored_tokens, avg(polarity) AS sentiment_score
FROM stored_words
JOIN (SELECT word, avg(polarity) AS polarity FROM lexicon WHERE polarity IS NOT NULL GROUP BY word) USING (word)
GROUP BY platform, row_id
