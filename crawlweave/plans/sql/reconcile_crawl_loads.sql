WITH facts AS (
    SELECT crawl_id, 1 AS loads, coalesce(post_count, 0) AS posts, 0 AS kept
    FROM (SELECT DISTINCT * FROM processing_log)
    WHERE success AND event_type = 'table_load' AND crawl_id IS NOT NULL
    UNION ALL
    SELECT crawl_id, 0, 0, 1 FROM stored
)
SELECT crawl_id, sum(loads)::BIGINT AS logged_loads, sum(posts)::BIGINT AS logged_posts,
       sum(kept)::BIGINT AS stored_rows,
       CASE WHEN logged_loads = 0 THEN 'unlogged'
            WHEN stored_rows = logged_posts THEN 'matches'
            WHEN stored_rows < logged_posts THEN 'missing_rows'
            ELSE 'extra_rows' END AS finding
FROM facts
GROUP BY crawl_id
