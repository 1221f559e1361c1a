WITH downloads AS (
    SELECT media_url, last_status_update, unnest(processing_metadata) FROM media_tracking WHERE status = 'completed'
), copies AS (
    SELECT media_url, storage_path, file_size FROM downloads WHERE storage_path <> ''
    QUALIFY row_number() OVER (
        PARTITION BY media_url ORDER BY last_status_update DESC, storage_path, file_size DESC NULLS LAST
    ) = 1
), tracked AS (
    SELECT DISTINCT platform, post_id, media_type, media_url
    FROM media_tracking WHERE media_type IN ('video', 'image', 'thumbnail')
)
SELECT platform, post_id, competitor,
    coalesce(
        list(struct_pack(media_type, media_url, storage_path, file_size) ORDER BY media_type, media_url)
            FILTER (media_url IS NOT NULL),
        []
    ) AS media,
    count(storage_path) AS downloaded_links,
    coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
    CASE
        WHEN count(media_url) = 0 THEN 'untracked'
        WHEN count(storage_path) = count(media_url) THEN 'complete'
        WHEN count(storage_path) = 0 THEN 'missing'
        ELSE 'partial'
    END AS media_state
FROM newest LEFT JOIN tracked USING (platform, post_id) LEFT JOIN copies USING (media_url)
GROUP BY platform, post_id, competitor
