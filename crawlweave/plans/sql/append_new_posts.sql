WITH candidates AS (
    SELECT row_id, platform, crawl_id, if(regexp_matches(post_id, '[^\t-\r\x{85}\p{Z}]'), post_id, NULL) AS post_id
    FROM usable
)
SELECT *, platform || if(platform = 'youtube', '_videos', '_posts') AS target_table
FROM candidates AS post
WHERE if(post_id IS NULL,
         NOT EXISTS (SELECT 1 FROM candidates WHERE crawl_id = post.crawl_id AND post_id IS NOT NULL),
         NOT EXISTS (SELECT 1 FROM stored WHERE platform = post.platform AND post_id = post.post_id))
