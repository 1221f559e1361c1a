SELECT platform, row_id, post_id, crawl_id, competitor, brand, category, crawl_date, processed_date, grouped_date,
       posted_at, post_text, hashtags, likes
FROM stored
