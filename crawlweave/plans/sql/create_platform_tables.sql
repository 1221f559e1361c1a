WITH defined AS (
    SELECT platform, schema_version, 0 AS section, unnest(range(12)) AS place,
           unnest(['id', 'crawl_id', 'snapshot_id', 'platform', 'competitor', 'brand', 'category', 'crawl_date',
                   'processed_date', 'schema_version', 'processing_version', 'data_quality_score']) AS column_name,
           CASE WHEN column_name LIKE '%date' THEN 'TIMESTAMP' WHEN column_name LIKE '%score' THEN 'FLOAT64' END
               AS target_type,
           column_name IN ('id', 'crawl_id', 'platform', 'competitor', 'processed_date') AS is_required
    FROM (SELECT DISTINCT platform, schema_version FROM field_mappings)
    UNION ALL
    SELECT platform, schema_version, 1, mapping_id, target_field, target_type, is_required FROM field_mappings
), kept AS (
    SELECT * FROM defined
    QUALIFY row_number() OVER (PARTITION BY platform, schema_version, column_name ORDER BY section, place) = 1
)
SELECT platform, schema_version,
       (row_number() OVER (PARTITION BY platform, schema_version ORDER BY section, place))::INT AS position,
       column_name,
       CASE target_type WHEN 'INT64' THEN 'bigint' WHEN 'FLOAT64' THEN 'double' WHEN 'BOOL' THEN 'boolean'
                        WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date'
                        WHEN 'ARRAY<STRING>' THEN 'array<string>' WHEN 'ARRAY<INT64>' THEN 'array<bigint>'
                        ELSE 'string' END AS data_type,
       CASE WHEN data_type LIKE 'array%' THEN 'REPEATED' WHEN is_required THEN 'REQUIRED' ELSE 'NULLABLE' END
           AS field_mode,
       column_name = first(column_name) OVER (
           PARTITION BY platform, schema_version
           ORDER BY list_position(['date_posted', 'published_at', 'processed_date'], column_name) NULLS LAST
       ) AS is_partition,
       list_position(['competitor', 'brand', CASE platform WHEN 'facebook' THEN 'page_name'
                      WHEN 'tiktok' THEN 'author_name' WHEN 'youtube' THEN 'channel_name' END], column_name)
                          AS cluster_rank
FROM kept
