WITH keyed AS (
    SELECT *, (SELECT list(key) FROM json_each(doc) WHERE is_object AND type <> 'NULL') AS keys FROM records
)
SELECT row_id,
       CASE WHEN keys @> ['post_id', 'url', 'date_posted'] THEN 'facebook'
            WHEN keys @> ['id', 'webVideoUrl', 'createTimeISO'] THEN 'tiktok'
            WHEN keys @> ['id', 'url', 'title', 'channelId'] THEN 'youtube'
            ELSE 'unknown' END AS detected_platform,
       platform AS crawl_platform,
       coalesce(detected_platform NOT IN ('unknown', lower(platform)), false) AS misfiled
FROM keyed LEFT JOIN crawls USING (crawl_id)
