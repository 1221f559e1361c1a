WITH tracked AS (
    SELECT *, row_number() OVER () AS place FROM media_tracking
), applied AS (
    SELECT any_value(tracked) AS old,
           coalesce(list(report ORDER BY updated_at DESC, update_id DESC) FILTER (update_id IS NOT NULL), []) AS reports
    FROM tracked
    LEFT JOIN (SELECT DISTINCT * FROM media_updates) AS report
        ON report.media_id = tracked.media_id AND updated_at > last_status_update
    GROUP BY place
), merged AS (
    SELECT *, [r FOR r IN reports IF r.status = 'failed'] AS failures,
           coalesce([r.processing_metadata FOR r IN reports IF r.processing_metadata IS NOT NULL][1],
                    old.processing_metadata) AS result
    FROM applied
)
SELECT old.media_id, old.detection_timestamp, coalesce(reports[1].status, old.status) AS status,
       coalesce([r.updated_at FOR r IN reports IF r.status = 'processing'][1], old.processing_start_timestamp)
           AS processing_start_timestamp,
       coalesce([r.updated_at FOR r IN reports IF r.status IN ('completed', 'failed')][1], old.processing_end_timestamp)
           AS processing_end_timestamp,
       coalesce(reports[1].updated_at, old.last_status_update) AS last_status_update,
       if(len(failures) > 0, coalesce(old.retry_count, 0) + len(failures), old.retry_count) AS retry_count,
       coalesce([r.error_message FOR r IN failures IF r.error_message <> ''][1], old.error_message) AS error_message,
       result.file_size, result.storage_path
FROM merged
