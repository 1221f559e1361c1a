SELECT video_definition, video_format, count(*) AS posts, avg(play_count) AS avg_play_count
FROM tiktok_posts
GROUP BY video_definition, video_format
