SELECT platform, post_id, count(*) OVER (PARTITION BY platform) AS stored_rows, row_id, crawl_id, competitor,
       posted_at, post_text, hashtags, likes, comments, "views"
FROM stored
WHERE post_id = '9061803398874989'
QUALIFY row_number() OVER (PARTITION BY platform ORDER BY crawl_date DESC NULLS LAST, row_id DESC) = 1
