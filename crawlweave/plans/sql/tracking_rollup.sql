SELECT CASE WHEN platform IS NOT NULL THEN 'platform' WHEN status IS NOT NULL THEN 'status' ELSE 'all' END
           AS summary_level,
       coalesce(platform, status, 'all') AS summary_key, count(*) AS total_media,
       count(*) FILTER (retry_count > 0) AS retried_items, count(DISTINCT media_type) AS media_types,
       coalesce(avg(nullif(pair_mean, 0)), 0) AS avg_duration_seconds
FROM (SELECT *, avg(seconds) OVER (PARTITION BY platform, status) AS pair_mean FROM recent_media)
GROUP BY GROUPING SETS ((platform), (status), ())
