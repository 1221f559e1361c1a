SELECT platform, crawl_id, count(*) AS row_count, count(*) - count(DISTINCT post_id) AS repeated_rows,
       min(posted_at) AS earliest_posted, max(posted_at) AS latest_posted, avg(score) AS avg_quality_score
FROM stored
GROUP BY platform, crawl_id
