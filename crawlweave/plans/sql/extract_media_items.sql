WITH named AS (
    SELECT *, coalesce(owner_id, 'unknown') AS own_id,
           coalesce(nullif(texts[if(platform = 'tiktok', 'authorMeta.id', 'channelId')], ''), 'unknown') AS account
    FROM links
)
SELECT row_id, position, crawl_id, platform, media_type, media_url,
       CASE WHEN slot = 0 THEN coalesce(attachment_id, 'fb_attach_' || place)
            WHEN platform = 'facebook' THEN ['page_logo', 'post_featured_image'][slot]
            ELSE [own_id, own_id || if(platform = 'tiktok', '_cover', '_thumbnail'),
                  account || '_avatar', account || '_banner'][slot] END AS media_id,
       if(media_type = 'video', picture, NULL) AS thumbnail_url, own_id AS post_id,
       coalesce(CASE platform WHEN 'facebook' THEN coalesce(nullif(texts['post_url'], ''), texts['url'])
                              WHEN 'tiktok' THEN texts['webVideoUrl']
                              ELSE coalesce(nullif(texts['url'], ''), texts['video_url']) END, '') AS post_url,
       coalesce(nullif(date_field, ''), if(platform = 'youtube', texts['publishedAt'], NULL), '') AS date_text
FROM named
