SELECT platform, post_id, count(DISTINCT usable.row_id) AS candidate_rows, count(DISTINCT stored.row_id) AS stored_rows,
       count(DISTINCT stored.crawl_id) AS stored_crawls, min(processed_date) AS first_processed
FROM usable JOIN stored USING (platform, post_id)
WHERE regexp_matches(post_id, '[^\t-\r\x{85}\p{Z}]')
GROUP BY platform, post_id
