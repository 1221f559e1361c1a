WITH open_entries AS (
    SELECT DISTINCT * FROM processing_log AS failure
    WHERE crawl_id IS NOT NULL AND NOT success AND NOT EXISTS (
        SELECT 1 FROM processing_log
        WHERE success AND crawl_id = failure.crawl_id AND event_type = failure.event_type
              AND event_timestamp >= failure.event_timestamp
    )
)
SELECT crawl_id, event_type, count(*) AS open_failures, min(event_timestamp) AS first_failed_at,
       max(event_timestamp) AS last_failed_at,
       first(error_message ORDER BY event_timestamp DESC, error_message NULLS LAST) AS last_error,
       (SELECT count(*) FROM stored WHERE stored.crawl_id = open_entries.crawl_id) AS stored_rows
FROM open_entries
GROUP BY crawl_id, event_type
