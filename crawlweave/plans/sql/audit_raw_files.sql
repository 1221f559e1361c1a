WITH files AS (
    SELECT gcs_path, try_cast(content AS JSON) AS doc,
           CASE WHEN doc IS NULL THEN 'invalid'
                WHEN json_type(doc) = 'ARRAY' THEN 'array'
                WHEN json_type(doc) <> 'OBJECT' THEN 'scalar'
                WHEN json_exists(doc, '$.posts') THEN 'posts'
                WHEN json_exists(doc, '$.data') THEN 'data'
                ELSE 'single' END AS shape,
           CASE shape WHEN 'array' THEN json_type(doc, '$[*]')
                      WHEN 'posts' THEN json_type(doc, '$.posts[*]')
                      WHEN 'data' THEN json_type(doc, '$.data[*]')
                      WHEN 'single' THEN ['OBJECT']
                      ELSE [] END AS kinds
    FROM raw_files
), announced AS (
    SELECT context['gcs_path'] AS gcs_path, count(*) AS named FROM decoded WHERE gcs_path IS NOT NULL GROUP BY 1
)
SELECT gcs_path, CASE WHEN shape IS NULL THEN 'lost' WHEN named IS NULL THEN 'unannounced' ELSE 'announced' END
           AS file_state,
       coalesce(named, 0) AS deliveries, shape, len([kind FOR kind IN kinds IF kind = 'OBJECT']) AS post_count,
       len(kinds) - post_count AS dropped_elements
FROM files FULL JOIN announced USING (gcs_path)
