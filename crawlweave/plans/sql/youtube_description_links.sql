SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY place) - 1)::INT AS position, post_id AS video_id,
       competitor, texts['descriptionLinks[' || place || '].url'] AS url,
       coalesce(nullif(texts['descriptionLinks[' || place || '].text'], ''), url) AS link_text
FROM (SELECT *, unnest(range(json_array_length(doc, '$.descriptionLinks')::BIGINT)) AS place FROM usable)
WHERE platform = 'youtube' AND url <> ''
