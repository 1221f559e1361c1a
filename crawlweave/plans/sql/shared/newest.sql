-- Each stored post by its newest row.
SELECT * FROM stored
QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY crawl_date DESC NULLS LAST, row_id DESC) = 1
