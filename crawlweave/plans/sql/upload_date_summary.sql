SELECT CASE WHEN crawl_id IS NOT NULL THEN 'crawl' WHEN platform IS NOT NULL THEN 'platform' ELSE 'all' END
           AS summary_level,
       coalesce(crawl_id, platform, 'all') AS summary_key, count(*) AS total_posts,
       count(*) - count(upload_date) AS unknown_dates, count(DISTINCT upload_date) AS valid_dates,
       count(DISTINCT coalesce(upload_date::VARCHAR, 'unknown')) AS date_groups,
       min(upload_date) AS earliest_upload_date, max(upload_date) AS latest_upload_date,
       coalesce(max(upload_date) - min(upload_date) + 1, 0) AS date_range_days
FROM usable
GROUP BY GROUPING SETS ((crawl_id), (platform), ())
