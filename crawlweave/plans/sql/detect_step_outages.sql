WITH ordered AS (
    SELECT *, count_if(success) OVER (
               PARTITION BY event_type ORDER BY event_timestamp, success ROWS UNBOUNDED PRECEDING) AS run,
           min(if(success, event_timestamp, NULL)) OVER (
               PARTITION BY event_type ORDER BY event_timestamp DESC, success DESC) AS next_success
    FROM (SELECT DISTINCT * FROM processing_log)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_type, run ORDER BY event_timestamp)
        = CASE event_type WHEN 'table_load' THEN 5 WHEN 'archive_write' THEN 3 WHEN 'media_batch' THEN 10 END AS opens
    FROM ordered
    WHERE NOT success
)
SELECT event_type, min(event_timestamp) AS first_failed_at, max(event_timestamp) AS last_failed_at,
       min(next_success) AS recovered_at, count(*) AS failures, count(DISTINCT crawl_id) AS crawls,
       coalesce(sum(post_count), 0)::BIGINT AS failed_posts, coalesce(bool_or(opens), false) AS is_outage,
       min(if(opens, event_timestamp, NULL)) AS opened_at
FROM numbered
GROUP BY event_type, run
