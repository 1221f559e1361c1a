SELECT author_region, business_category, count(*) AS posts,
       avg(if(play_count > 0,
              (coalesce(digg_count, 0) + coalesce(comment_count, 0) + coalesce(share_count, 0)) / play_count,
              0)) AS avg_engagement_rate
FROM tiktok_posts
WHERE is_commerce_user
GROUP BY author_region, business_category
