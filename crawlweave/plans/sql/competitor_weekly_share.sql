WITH weekly AS (
    SELECT week_start, category, competitor, count(*) AS posts, sum(engagement)::BIGINT AS engagement
    FROM newest
    GROUP BY week_start, category, competitor
)
SELECT *, posts / sum(posts) OVER market AS post_share,
       if(sum(engagement) OVER market > 0, engagement / sum(engagement) OVER market, NULL) AS engagement_share,
       (rank() OVER (PARTITION BY week_start, category ORDER BY engagement DESC))::INT AS competitor_rank
FROM weekly
WINDOW market AS (PARTITION BY week_start, category)
