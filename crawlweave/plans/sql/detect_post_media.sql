SELECT row_id, count(kind) AS media_count, count(*) FILTER (kind = 'video') > 0 AS has_video,
       count(*) FILTER (kind = 'image') > 0 AS has_image, media_count > 0 AS processing_requested,
       coalesce(list(link ORDER BY kind DESC, place) FILTER (link IS NOT NULL), []) AS media_urls,
       first(link ORDER BY place) FILTER (kind = 'image' AND link IS NOT NULL) AS primary_image_url
FROM usable LEFT JOIN classified_attachments USING (row_id)
GROUP BY row_id
