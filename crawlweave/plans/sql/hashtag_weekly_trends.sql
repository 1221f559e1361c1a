WITH weekly AS (
    SELECT platform, week_start, lower(tag) AS hashtag, count(DISTINCT post_id) AS posts,
           count(DISTINCT competitor) AS competitors
    FROM (SELECT *, unnest(hashtags) AS tag FROM newest)
    WHERE tag <> ''
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.posts, 0) AS previous_posts, this.posts - previous_posts AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS earlier
        ON earlier.platform = this.platform AND earlier.hashtag = this.hashtag
            AND earlier.week_start = this.week_start - 7
)
SELECT platform, week_start, hashtag,
       (row_number() OVER (PARTITION BY platform, week_start ORDER BY gain DESC, posts DESC, hashtag))::INT
           AS trend_rank,
       posts, previous_posts, gain, competitors
FROM compared
WHERE gain > 0
QUALIFY trend_rank <= 20
