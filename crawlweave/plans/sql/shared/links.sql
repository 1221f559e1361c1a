-- Every media link of every usable post, numbered within the post.
SELECT *, (row_number() OVER (PARTITION BY row_id ORDER BY slot, place) - 1)::INT AS position,
       coalesce(nullif(post_id, ''),
                nullif(texts[CASE platform WHEN 'facebook' THEN 'id' WHEN 'youtube' THEN 'video_id' END], ''))
                    AS owner_id
FROM (
    SELECT row_id, 0 AS slot, place, media_type, media_url, id AS attachment_id, url AS picture FROM attachment_links
    UNION ALL
    SELECT row_id, slot, 0, media_type, coalesce(nullif(texts[path], ''), texts[fallback]), NULL, NULL
    FROM usable JOIN (VALUES
        ('facebook', 1, 'profile_image', 'page_logo', NULL),
        ('facebook', 2, 'image', 'post_image', NULL),
        ('tiktok', 1, 'video', 'webVideoUrl', 'video_url'),
        ('tiktok', 2, 'thumbnail', 'videoMeta.coverUrl', 'videoMeta.cover'),
        ('tiktok', 3, 'profile_image', 'authorMeta.avatar', NULL),
        ('youtube', 1, 'video', 'url', 'video_url'),
        ('youtube', 2, 'thumbnail', 'thumbnailUrl', 'thumbnail'),
        ('youtube', 3, 'profile_image', 'channel_metadata.avatar_url', NULL),
        ('youtube', 4, 'banner_image', 'channel_metadata.banner_url', NULL)
    ) AS places (platform, slot, media_type, path, fallback) USING (platform)
) JOIN usable USING (row_id)
WHERE media_url <> ''
