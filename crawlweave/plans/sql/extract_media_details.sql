WITH found AS (
    SELECT row_id, platform, 0 AS slot, place, media_type, media_url, item AS frame,
           if(regexp_full_match(item ->> 'video_length', '\d+') OR json_type(item, '$.video_length') = 'BIGINT',
              (item ->> 'video_length')::DOUBLE / 1000, NULL) AS seconds
    FROM attachment_links
    UNION ALL
    SELECT row_id, platform, slot, 0, media_type, coalesce(nullif(texts[path], ''), texts[fallback]),
           if(platform = 'tiktok' AND slot <= 2, doc -> 'videoMeta', NULL),
           CASE WHEN platform = 'tiktok' THEN numbers['videoMeta.duration']::DOUBLE
                WHEN platform = 'youtube' AND regexp_full_match(texts['duration'], '\d+(:\d+){0,2}')
                THEN list_reduce(split(texts['duration'], ':')::DOUBLE[], lambda so_far, part: so_far * 60 + part) END
    FROM usable JOIN (VALUES
        ('facebook', 1, 'profile_image', 'page_logo', NULL),
        ('tiktok', 1, 'video', 'webVideoUrl', NULL),
        ('tiktok', 2, 'thumbnail', 'videoMeta.coverUrl', NULL),
        ('tiktok', 3, 'profile_image', 'authorMeta.avatar', NULL),
        ('youtube', 1, 'video', 'url', 'video_url'),
        ('youtube', 2, 'thumbnail', 'thumbnailUrl', NULL),
        ('youtube', 3, 'profile_image', 'channelAvatarUrl', NULL),
        ('youtube', 4, 'banner_image', 'channelBannerUrl', NULL)
    ) AS places (platform, slot, media_type, path, fallback) USING (platform)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY slot, place) - 1)::INT AS position, platform,
       media_type, media_url, if(media_type = 'video', seconds, NULL) AS duration_seconds,
       if(json_type(frame, '$.width') IN ('UBIGINT', 'BIGINT'), (frame ->> 'width')::BIGINT, NULL) AS width,
       if(json_type(frame, '$.height') IN ('UBIGINT', 'BIGINT'), (frame ->> 'height')::BIGINT, NULL) AS height
FROM found
WHERE media_url <> ''
