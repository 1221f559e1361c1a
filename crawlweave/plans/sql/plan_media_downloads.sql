WITH timed AS (
    SELECT *, CASE media_type WHEN 'video' THEN 'video' WHEN 'profile_image' THEN 'profile' ELSE 'image' END
               AS media_category,
           CASE platform WHEN 'tiktok' THEN 'videoMeta.duration' WHEN 'youtube' THEN 'duration' END AS source,
           coalesce(numbers[source], texts[source]) AS duration
    FROM links
    WHERE media_type <> 'banner_image'
)
SELECT row_id, position, crawl_id, media_url, media_category, if(media_type = 'video', 'high', 'normal') AS priority,
       row_number() OVER (PARTITION BY crawl_id, media_category ORDER BY row_id, position) AS processing_order,
       CASE WHEN media_type <> 'video' THEN 0.5
            WHEN regexp_full_match(duration, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN duration::DOUBLE
            WHEN regexp_full_match(duration, '\d+(:\d+){1,2}')
            THEN list_reduce(split(duration, ':')::DOUBLE[], lambda so_far, part: so_far * 60 + part)
            ELSE 30 END AS expected_size_mb
FROM timed
