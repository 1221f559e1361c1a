-- The rows of all platform tables under common names, with their completeness points.
SELECT *, coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) AS engagement,
       date_trunc('week', grouped_date)::DATE AS week_start, points::DOUBLE / 10 AS score
FROM (
    SELECT 'facebook' AS platform, row_id, crawl_id, snapshot_id, competitor, brand, category, crawl_date,
           processed_date, grouped_date, hashtags, post_id, date_posted AS posted_at, post_content AS post_text,
           user_profile_id AS account_id, page_name AS account_name, page_verified AS verified,
           page_followers AS followers, likes, comments, shares, video_views AS "views",
           1.0 + if(post_content <> '', 4, 0) + if(likes > 0 OR comments > 0, 2, 0)
               + if(json_array_length(try_cast(attachments AS JSON)) > 0, 2, 0) + if(page_name <> '', 1, 0) AS points
    FROM facebook_posts
    UNION ALL
    SELECT 'tiktok', row_id, crawl_id, snapshot_id, competitor, brand, category, crawl_date,
           processed_date, grouped_date, hashtags, video_id, date_posted, description,
           user_profile_id, author_name, author_verified,
           author_follower_count, digg_count, comment_count, share_count, play_count,
           1.0 + if(description <> '', 3, 0) + if(digg_count > 0 OR comment_count > 0, 3, 0)
               + if(video_url <> '' AND duration_seconds <> 0, 2, 0) + if(author_name <> '', 1, 0)
    FROM tiktok_posts
    UNION ALL
    SELECT 'youtube', row_id, crawl_id, snapshot_id, competitor, brand, category, crawl_date,
           processed_date, grouped_date, hashtags, video_id, published_at, description,
           channel_id, channel_name, channel_verified,
           channel_subscriber_count, like_count, comment_count, NULL, view_count,
           1.0 + if(title <> '', 2, 0) + if(description <> '', 2, 0) + if(like_count > 0 AND view_count > 0, 2.5, 0)
               + if(thumbnail_url <> '' AND duration <> '', 1.5, 0) + if(channel_name <> '', 1, 0)
    FROM youtube_videos
)
