WITH items AS (
    SELECT *, coalesce(retry_count, 0) AS retries FROM media_tracking
    QUALIFY row_number() OVER (PARTITION BY crawl_id, media_id ORDER BY last_status_update DESC, retries DESC, status)
        = 1
)
SELECT crawl_id, count(*) AS media_items, count(*) FILTER (status = 'completed') AS completed_items,
       count(*) FILTER (status = 'failed' AND retries < 3) AS retryable_items,
       count(*) FILTER (status = 'failed' AND retries >= 3) AS exhausted_items,
       count(*) FILTER (status NOT IN ('completed', 'failed')) AS open_items,
       completed_items / media_items AS completion_rate,
       if(open_items = 0 AND retryable_items = 0, max(last_status_update), NULL) AS finished_at
FROM items
GROUP BY crawl_id
