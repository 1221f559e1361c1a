SELECT event_type, (rank() OVER (PARTITION BY event_type ORDER BY event_timestamp DESC))::INT AS recency_rank, event_id,
       crawl_id, event_timestamp, processing_duration_seconds, post_count, media_count, success, error_message
FROM processing_log
QUALIFY recency_rank <= 10
