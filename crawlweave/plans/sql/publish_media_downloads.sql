WITH found AS (
    SELECT row_id, 0 AS slot, place, media_type, media_url, coalesce(id, 'unknown') AS media_id FROM attachment_links
    UNION ALL
    SELECT row_id, slot, 0, media_type, coalesce(nullif(texts[path], ''), texts[fallback]),
           if(platform = 'facebook', path, coalesce(post_id, 'unknown'))
    FROM usable JOIN (VALUES
        ('facebook', 1, 'profile_image', 'page_logo', NULL),
        ('facebook', 2, 'post_image', 'post_image', NULL),
        ('tiktok', 1, 'video', 'webVideoUrl', NULL),
        ('tiktok', 2, 'thumbnail', 'videoMeta.coverUrl', NULL),
        ('tiktok', 3, 'profile_image', 'authorMeta.avatar', NULL),
        ('youtube', 1, 'video', 'url', 'video_url'),
        ('youtube', 2, 'thumbnail', 'thumbnailUrl', NULL),
        ('youtube', 3, 'profile_image', 'channel_metadata.avatar_url', 'channelAvatarUrl'),
        ('youtube', 4, 'banner_image', 'channel_metadata.banner_url', 'channelBannerUrl')
    ) AS places (platform, slot, media_type, path, fallback) USING (platform)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY slot, place) - 1)::INT AS position,
       concat_ws('_', crawl_id, coalesce(post_id, 'unknown'), media_id, media_type) AS event_id,
       media_id, media_type, media_url,
       format('media/{}/competitor={}/brand={}/category={}/{}/{}s/{}{}', platform, coalesce(competitor, 'unknown'),
              coalesce(brand, 'unknown'), coalesce(category, 'unknown'),
              strftime(coalesce(upload_date, DATE '2025-07-01'), 'year=%Y/month=%m/day=%d'), media_type, media_id,
              coalesce([replace(ending, 'jpeg', 'jpg') FOR ending IN ['.mp4', '.jpg', '.jpeg', '.png', '.gif', '.webp']
                        IF contains(lower(media_url), ending)][1],
                       if(media_type = 'video', '.mp4', '.jpg'))) AS storage_path,
       'normal' AS priority, 3 AS max_retries, 60 AS timeout_seconds
FROM found JOIN usable USING (row_id)
WHERE media_url <> ''
