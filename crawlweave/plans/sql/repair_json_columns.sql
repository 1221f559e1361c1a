WITH cells AS (
    SELECT 'facebook' AS platform, row_id, 'reactions_by_type' AS column_name, reactions_by_type AS content
    FROM facebook_posts
    UNION ALL SELECT 'facebook', row_id, 'attachments', attachments FROM facebook_posts
    UNION ALL SELECT 'youtube', row_id, 'description_links', description_links FROM youtube_videos
)
SELECT platform, row_id, column_name,
       CASE WHEN coalesce(content, '') = '' THEN 'empty'
            WHEN NOT json_valid(content) THEN 'invalid'
            WHEN json_type(content) IN ('ARRAY', 'OBJECT') THEN lower(json_type(content))
            ELSE 'scalar' END AS json_kind,
       if(json_kind = 'array', json_array_length(content)::INT, NULL) AS element_count,
       if(json_kind IN ('empty', 'invalid'), NULL, trim(content, E' \t\r\n')) AS json_value
FROM cells
