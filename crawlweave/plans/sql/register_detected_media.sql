SELECT concat_ws('_', crawl_id, owner_id, media_type, md5(media_url)[:8]) AS media_id, media_url, owner_id AS post_id,
       crawl_id, 'detected' AS status, media_type, platform, competitor, brand, category,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS detection_timestamp, detection_timestamp AS last_status_update,
       0::BIGINT AS retry_count, 'medium' AS priority, platform || '_media_processing' AS processing_queue
FROM links
WHERE owner_id <> '' AND crawl_id <> '' AND competitor <> ''
