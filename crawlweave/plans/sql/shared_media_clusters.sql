WITH RECURSIVE uses AS (
    SELECT DISTINCT {'platform': platform, 'post_id': post_id} AS post, media_url
    FROM media_tracking
    WHERE media_type IN ('video', 'image', 'thumbnail')
), reached AS (
    SELECT post, media_url FROM uses
    UNION
    SELECT reached.post, onward.media_url
    FROM reached JOIN uses AS sharer USING (media_url) JOIN uses AS onward ON onward.post = sharer.post
)
SELECT reached.post.platform, reached.post.post_id, min(uses.post).platform AS cluster_platform,
       min(uses.post).post_id AS cluster_post_id, count(DISTINCT uses.post) AS cluster_posts,
       count(DISTINCT media_url) AS cluster_urls
FROM reached JOIN uses USING (media_url)
GROUP BY reached.post
