SELECT lower(regexp_replace(texts['keywords[' || place || ']'], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
           AS keyword,
       count(*) AS occurrences, count(DISTINCT nullif(post_id, '')) AS videos,
       count(DISTINCT nullif(texts['channelId'], '')) AS channels
FROM (SELECT *, unnest(range(json_array_length(doc, '$.keywords')::BIGINT)) AS place FROM usable)
WHERE platform = 'youtube' AND keyword <> ''
GROUP BY 1
