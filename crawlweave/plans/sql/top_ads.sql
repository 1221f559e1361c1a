WITH ads AS (
    SELECT *, coalesce(digg_count, 0) + coalesce(comment_count, 0) + coalesce(share_count, 0) AS total_engagement,
           if(play_count > 0, total_engagement / play_count, 0) AS engagement_rate
    FROM tiktok_posts
    WHERE is_ad
)
SELECT row_id, row_number() OVER (ORDER BY total_engagement DESC, row_id) AS ad_rank, video_id, competitor,
       description, total_engagement, engagement_rate
FROM ads
WHERE engagement_rate > 0.01
