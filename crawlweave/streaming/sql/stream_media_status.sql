SELECT media_id, last(status ORDER BY updated_at, update_id) AS status, max(updated_at) AS last_status_update,
       max(updated_at) FILTER (status = 'processing') AS processing_start_timestamp,
       max(updated_at) FILTER (status IN ('completed', 'failed')) AS processing_end_timestamp,
       count(DISTINCT update_id) FILTER (status = 'failed') AS retry_count,
       last(error_message ORDER BY updated_at, update_id) FILTER (status = 'failed' AND error_message <> '')
           AS error_message,
       last(processing_metadata.file_size ORDER BY updated_at, update_id) FILTER (processing_metadata IS NOT NULL)
           AS file_size
FROM media_updates
GROUP BY media_id
