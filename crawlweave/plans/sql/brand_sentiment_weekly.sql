WITH weekly AS (
    SELECT competitor, brand, week_start, count(*) AS posts, count(scored_tokens) AS scored_posts,
           avg(coalesce(sentiment_score, 0)) AS avg_sentiment
    FROM newest LEFT JOIN sentiments USING (platform, row_id)
    GROUP BY competitor, brand, week_start
)
SELECT this.*, earlier.avg_sentiment AS previous_avg_sentiment
FROM weekly AS this
LEFT JOIN weekly AS earlier
    ON earlier.competitor = this.competitor AND earlier.brand IS NOT DISTINCT FROM this.brand
    AND earlier.week_start = this.week_start - 7
