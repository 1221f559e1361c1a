SELECT 'facebook' AS platform, count(*) AS total_posts, min(grouped_date) AS earliest_date,
       max(grouped_date) AS latest_date, avg(coalesce(likes, 0)) AS avg_total_reactions, avg(likes) AS avg_likes,
       avg(comments) AS avg_comments, avg(shares) AS avg_shares, count(DISTINCT page_name) AS unique_pages,
       count(*) FILTER (page_verified) AS verified_posts, avg(coalesce(length(post_content), 0)) AS avg_text_length,
       avg(coalesce(len(hashtags), 0)) AS avg_hashtag_count
FROM facebook_posts
