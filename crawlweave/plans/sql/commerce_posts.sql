SELECT row_id, video_id, competitor, author_name, business_category, hashtags, is_ad, duration_seconds
FROM tiktok_posts
WHERE is_commerce_user
