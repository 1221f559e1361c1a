WITH posts AS (
    SELECT * FROM facebook_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY crawl_date DESC NULLS LAST, row_id DESC) = 1
), counted AS (
    SELECT competitor, if(json_type(item, '$.type') = 'VARCHAR', item ->> '$.type', '') AS reaction_type,
           item ->> '$.reaction_count' AS written,
           CASE json_type(item, '$.reaction_count')
               WHEN 'DOUBLE' THEN trunc(written::DOUBLE)::BIGINT
               WHEN 'BOOLEAN' THEN written::BOOLEAN::BIGINT
               ELSE if(regexp_full_match(written, '\s*[+-]?\d+\s*'), try_cast(written AS BIGINT), 0) END AS amount
    FROM (SELECT competitor, unnest(json_extract(try_cast(reactions_by_type AS JSON), '$[*]')) AS item FROM posts)
)
SELECT competitor, reaction_type, sum(amount)::BIGINT AS reactions,
       reactions / sum(reactions) OVER (PARTITION BY competitor) AS reaction_share
FROM counted
WHERE amount > 0
GROUP BY competitor, reaction_type
