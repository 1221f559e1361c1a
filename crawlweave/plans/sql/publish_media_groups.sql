WITH batches AS (
    SELECT crawl_id, count(*) AS batch_items,
           unnest(['video', 'image', 'thumbnail', 'profile_image', 'banner_image']) AS media_type,
           unnest([1, 2, 3, 4, 5]) AS priority_order
    FROM links
    GROUP BY crawl_id
)
SELECT crawl_id, media_type || 's' AS media_group, priority_order, count(media_url) AS item_count,
       first(media_url ORDER BY row_id, position) AS first_url, batch_items, 60 + 30 * batch_items AS timeout_seconds,
       least(batch_items, 10) AS parallel_downloads
FROM batches LEFT JOIN links USING (crawl_id, media_type)
GROUP BY crawl_id, media_type, priority_order, batch_items
