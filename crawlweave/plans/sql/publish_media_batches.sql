SELECT crawl_id, platform, crawl_id || '_' || coalesce(snapshot_id, 'unknown') || '_batch_media' AS event_id,
       (SELECT count(*) FROM usable WHERE usable.crawl_id = links.crawl_id) AS total_posts,
       count(DISTINCT row_id) AS posts_with_media, count(*) AS total_media_items,
       count(*) FILTER (media_type = 'video') AS videos,
       count(*) FILTER (media_type IN ('image', 'thumbnail', 'profile_image')) AS images,
       count(*) FILTER (media_type IN ('image', 'thumbnail')) AS thumbnails,
       count(*) FILTER (media_type = 'profile_image') AS profile_images,
       if(videos / total_media_items > 0.5 OR total_media_items > 50, 'high', 'normal') AS priority,
       least(60 + 30 * total_media_items, 1800) AS timeout_seconds, least(total_media_items, 10) AS parallel_downloads,
       format('batch_media/{}/competitor={}/brand={}/category={}/year=2025/month=07/day=01/', platform,
              coalesce(competitor, 'unknown'), coalesce(brand, 'unknown'), coalesce(category, 'unknown')) AS base_path
FROM links
GROUP BY crawl_id, platform, snapshot_id, competitor, brand, category
