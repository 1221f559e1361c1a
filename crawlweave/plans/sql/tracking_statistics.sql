SELECT platform, status, count(*) AS item_count, avg(seconds) AS avg_duration_seconds,
       count(*) FILTER (retry_count > 0) AS retried_items, count(DISTINCT media_type) AS media_types
FROM recent_media
GROUP BY platform, status
