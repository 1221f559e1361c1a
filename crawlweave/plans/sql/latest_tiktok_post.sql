SELECT row_id, video_id, crawl_id, processed_date, description, hashtags, author_name, play_count, digg_count
FROM tiktok_posts
WHERE description IS NOT NULL OR play_count > 0
ORDER BY processed_date DESC, row_id DESC
LIMIT 1
