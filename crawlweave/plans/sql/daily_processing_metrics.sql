WITH entries AS (
    SELECT DISTINCT *, success AND processing_duration_seconds > 0 AND post_count IS NOT NULL
               AS timed FROM processing_log
)
SELECT event_timestamp::DATE AS "day", event_type, count(*) AS attempts, avg(success::INT) AS success_rate,
       avg(processing_duration_seconds) AS avg_duration_seconds,
       sum(post_count) FILTER (timed) / sum(processing_duration_seconds) FILTER (timed) AS posts_per_second
FROM entries
GROUP BY 1, 2
