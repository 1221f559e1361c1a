WITH centred AS (
    SELECT platform, post_id, account_id, count(*) OVER account AS account_posts, engagement,
           median(engagement::DOUBLE) OVER account AS median_engagement
    FROM newest
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY platform, account_id)
), spread AS (
    SELECT *, median(abs(engagement - median_engagement)) OVER (PARTITION BY platform, account_id) AS median_deviation
    FROM centred
)
SELECT *, (engagement - median_engagement) / median_deviation AS anomaly_score
FROM spread
WHERE account_posts >= 10 AND median_deviation > 0 AND abs(anomaly_score) > 10
