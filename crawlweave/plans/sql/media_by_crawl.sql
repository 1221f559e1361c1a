SELECT crawl_id, rank() OVER (PARTITION BY crawl_id ORDER BY detection_timestamp DESC, media_id) AS list_position,
       media_id, media_url, media_type, status, detection_timestamp, retry_count, processing_metadata.storage_path
FROM media_tracking
