WITH dated AS (
    SELECT lower(platform) AS source,
           texts[CASE source WHEN 'facebook' THEN 'date_posted' WHEN 'tiktok' THEN 'createTimeISO'
                             WHEN 'youtube' THEN 'date' END] AS date_field,
           if(contains(date_field, 'T'), split_part(date_field, 'T', 1), date_field[:10]) AS head
    FROM records LEFT JOIN crawls USING (crawl_id)
    WHERE is_object
)
SELECT if(regexp_full_match(head, '\d{4}-\d\d-\d\d') AND try_cast(head AS DATE) IS NOT NULL, head, 'unknown')
           AS upload_date,
       count(*) AS total_posts, count(*) FILTER (source = 'facebook') AS facebook_count,
       count(*) FILTER (source = 'tiktok') AS tiktok_count, count(*) FILTER (source = 'youtube') AS youtube_count,
       total_posts - facebook_count - tiktok_count - youtube_count AS other_count
FROM dated
GROUP BY 1
