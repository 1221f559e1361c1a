-- The attachments that are videos or images.
SELECT *, coalesce(nullif(video_url, ''), nullif(url, '')) AS link,
       CASE WHEN lower(type) = 'video' OR video_url <> '' OR lower(attachment_url) LIKE '%video%' THEN 'video'
            WHEN lower(type) IN ('photo', 'image')
                 OR regexp_matches(lower(url), '\.(jpg|jpeg|png|gif|webp|bmp)|scontent\.|fbcdn\.net')
                 OR regexp_matches(lower(url), '/(photos/|profile_image/|cover_photo/|photo\.php)') THEN 'image'
       END AS kind
FROM attachment_objects
WHERE kind IS NOT NULL
