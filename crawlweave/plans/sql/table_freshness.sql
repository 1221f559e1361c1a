SELECT platform, count(row_id) AS total_rows,
       count(*) FILTER (crawl_date >= TIMESTAMPTZ '2025-06-24 00:00:00+00') AS rows_since,
       count(*) FILTER (crawl_id[:5] = 'test_') AS test_rows,
       min(processed_date) FILTER (crawl_id[:5] = 'test_') AS oldest_test_record,
       max(processed_date) FILTER (crawl_id[:5] = 'test_') AS newest_test_record, max(processed_date) AS newest_record
FROM (VALUES ('facebook'), ('tiktok'), ('youtube')) AS platforms (platform)
LEFT JOIN stored USING (platform)
GROUP BY platform
