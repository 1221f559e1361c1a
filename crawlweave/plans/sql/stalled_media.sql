SELECT media_id, media_url, post_id, crawl_id, platform, competitor, processing_start_timestamp,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(processing_start_timestamp)) // 60000000
           AS stalled_minutes,
       retry_count, error_message
FROM media_tracking
WHERE status = 'processing' AND stalled_minutes >= 30
