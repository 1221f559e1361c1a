SELECT platform, row_id, post_id || '_' || crawl_id AS id, post_id, crawl_id, coalesce(snapshot_id, '') AS snapshot_id,
       competitor, coalesce(brand, '') AS brand, coalesce(category, '') AS category, crawl_date, posted_at,
       grouped_date,
       coalesce(post_text, '') AS post_text, coalesce(hashtags, []) AS hashtags, coalesce(account_id, '') AS account_id,
       coalesce(account_name, '') AS account_name, coalesce(verified, false) AS verified,
       coalesce(followers, 0) AS followers, coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments,
       coalesce(shares, 0) AS shares, coalesce("views", 0) AS "views"
FROM stored
