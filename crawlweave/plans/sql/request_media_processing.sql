SELECT crawl_id, count(DISTINCT row_id) AS posts_with_media, count(*) FILTER (kind = 'video') AS video_count,
       count(*) FILTER (kind = 'image') AS image_count,
       count(*) FILTER (kind = 'video' AND link LIKE 'http%') AS valid_videos,
       count(*) FILTER (kind = 'video' AND link NOT LIKE 'http%') AS invalid_videos,
       count(*) FILTER (kind = 'image' AND link LIKE 'http%') AS valid_images,
       count(*) FILTER (kind = 'image' AND link NOT LIKE 'http%') AS invalid_images,
       invalid_videos + invalid_images = 0 AS requested
FROM classified_attachments
GROUP BY crawl_id
