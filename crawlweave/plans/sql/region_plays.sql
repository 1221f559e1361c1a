SELECT author_region, count(*) AS posts, avg(play_count) AS avg_play_count
FROM tiktok_posts
GROUP BY author_region
