SELECT row_id, records.crawl_id,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN NOT is_object THEN 'not_object'
            WHEN crawls.crawl_id IS NULL THEN 'unknown_crawl'
            WHEN coalesce(platform, '') NOT IN ('facebook', 'tiktok', 'youtube') THEN 'unsupported_platform' END
                AS reason,
       payload
FROM records LEFT JOIN crawls ON crawls.crawl_id = records.crawl_id
WHERE reason IS NOT NULL
