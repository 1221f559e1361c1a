SELECT competitor,
       (row_number() OVER (PARTITION BY competitor ORDER BY processed_date DESC, platform, row_id DESC))::INT
           AS recency_rank,
       platform, row_id, post_id, crawl_id, processed_date, post_text
FROM stored
QUALIFY recency_rank <= 10
