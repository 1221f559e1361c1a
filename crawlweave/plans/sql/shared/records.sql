-- Raw records with the parsed payload, and its texts and numbers by path. Of a repeated key the last value counts.
SELECT row_id, crawl_id, payload, doc, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       map_from_entries([(leaf.path, leaf.content) FOR leaf IN leaves IF leaf.type = 'VARCHAR']) AS texts,
       map_from_entries([(leaf.path, leaf.content) FOR leaf IN leaves IF leaf.type <> 'VARCHAR']) AS numbers
FROM (
    SELECT *, (
        SELECT list(leaf) FROM (
            SELECT replace(fullkey[3:], '"', '') AS path, arg_max(type, id) AS type,
                   arg_max(atom ->> '$', id) AS content
            FROM json_tree(doc)
            WHERE type IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
            GROUP BY 1
        ) AS leaf
    ) AS leaves
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM raw_posts)
)
