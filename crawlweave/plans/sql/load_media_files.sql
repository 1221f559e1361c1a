SELECT row_id, place::INT AS position, coalesce(id, '') AS media_id, coalesce(post_id, '') AS post_id, crawl_id,
       coalesce(type, '') AS media_type, coalesce(url, '') AS media_url, coalesce(attachment_url, '') AS attachment_url,
       'pending' AS download_status, 'pending' AS processing_status, TIMESTAMPTZ '2025-07-01 00:00:00+00'
           AS created_date
FROM attachment_objects
WHERE platform = 'facebook'
