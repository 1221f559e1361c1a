WITH items AS (
    SELECT *, coalesce(retry_count, 0) AS retries FROM media_tracking
    QUALIFY row_number() OVER (
        PARTITION BY crawl_id, media_id
        ORDER BY last_status_update DESC, retries DESC, status, processing_start_timestamp NULLS FIRST,
                 media_url, media_type, platform, competitor
    ) = 1
)
SELECT crawl_id, media_id, media_url, media_type, platform, competitor, retries AS retry_count,
       if(status = 'failed', 'failed', 'stalled') AS cause,
       (SELECT min(nullif(processing_metadata.storage_path, '')) FROM media_tracking
        WHERE status = 'completed' AND media_url = items.media_url) AS reusable_path
FROM items
WHERE retries < 3
      AND (status = 'failed'
           OR (status = 'processing' AND processing_start_timestamp <= TIMESTAMPTZ '2025-06-30 23:30:00+00'))
