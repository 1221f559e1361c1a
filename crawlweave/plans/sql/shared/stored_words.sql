-- Every token of every stored row.
SELECT platform, row_id, unnest(regexp_extract_all(lower(post_text), '\p{L}+')) AS word FROM stored
