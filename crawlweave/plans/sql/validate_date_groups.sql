SELECT crawls.crawl_id, count(usable.row_id) AS total_posts,
       count(DISTINCT coalesce(upload_date::VARCHAR, 'unknown')) FILTER (usable.row_id IS NOT NULL) AS date_groups,
       count(*) - total_posts AS non_objects, count(*) FILTER (date_field <> '' AND upload_date IS NULL) AS bad_dates,
       total_posts - count(*) FILTER (post_id <> '' AND date_field <> '') AS warnings,
       non_objects + bad_dates = 0 AS is_valid
FROM crawls JOIN raw_posts USING (crawl_id) LEFT JOIN usable ON usable.row_id = raw_posts.row_id
WHERE crawls.platform IN ('facebook', 'tiktok', 'youtube')
GROUP BY crawls.crawl_id
