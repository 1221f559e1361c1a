SELECT event_type, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS event_count,
       count(*) FILTER (NOT success) AS failures, failures / event_count AS error_rate,
       coalesce(sum(post_count) FILTER (success), 0)::BIGINT AS posts_processed,
       max(processing_duration_seconds) AS max_duration_seconds, error_rate > 0.05 AS error_alert,
       failures > 10 AS failure_alert, coalesce(max_duration_seconds > 300, false) AS slow_alert
FROM processing_log
GROUP BY 1, 2
