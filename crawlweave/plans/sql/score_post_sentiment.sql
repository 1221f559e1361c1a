SELECT platform, row_id, coalesce(scored_tokens, 0) AS scored_tokens, coalesce(sentiment_score, 0) AS sentiment_score
FROM stored LEFT JOIN sentiments USING (platform, row_id)
