WITH completed AS (
    SELECT * FROM media_tracking WHERE status = 'completed'
), sizes AS (
    SELECT media_url, coalesce(max(processing_metadata.file_size), 0) AS bytes FROM completed GROUP BY media_url,
           media_id
), urls AS (
    SELECT media_url, count(DISTINCT crawl_id) AS crawl_count, min(detection_timestamp) AS first_detected
    FROM completed
    GROUP BY media_url
)
SELECT media_url, count(*) AS downloads, crawl_count, sum(bytes)::BIGINT AS total_bytes,
       (sum(bytes) - max(bytes))::BIGINT AS wasted_bytes, first_detected
FROM sizes JOIN urls USING (media_url)
GROUP BY media_url, crawl_count, first_detected
HAVING downloads >= 2
