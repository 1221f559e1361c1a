-- One row per object in a usable post's attachments.
SELECT row_id, crawl_id, platform, post_id, place, 'attachments[' || place || ']' AS path,
       doc -> ('$.' || path) AS item,
       texts[path || '.id'] AS id, texts[path || '.type'] AS type, texts[path || '.url'] AS url,
       texts[path || '.video_url'] AS video_url, texts[path || '.attachment_url'] AS attachment_url
FROM (SELECT *, unnest(range(json_array_length(doc, '$.attachments')::BIGINT)) AS place FROM usable)
WHERE json_type(item) = 'OBJECT'
