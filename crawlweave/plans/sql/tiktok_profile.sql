SELECT 'tiktok' AS platform, count(*) AS total_posts, min(grouped_date) AS earliest_date,
       max(grouped_date) AS latest_date,
       avg(coalesce(digg_count, 0) + coalesce(comment_count, 0) + coalesce(share_count, 0)) AS avg_engagement,
       avg(play_count) AS avg_play_count, count(DISTINCT author_name) AS unique_authors,
       count(*) FILTER (music_id <> '' OR music_title <> '') AS posts_with_music, count(*) FILTER (is_ad) AS ad_posts,
       avg(duration_seconds) AS avg_duration_seconds, avg(coalesce(len(hashtags), 0)) AS avg_hashtag_count
FROM tiktok_posts
