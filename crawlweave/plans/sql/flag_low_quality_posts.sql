SELECT platform, row_id, post_id, crawl_id, score AS data_quality_score,
       if(platform = 'youtube', 0.4, 0.3)::DOUBLE AS minimum_score
FROM stored
WHERE points < if(platform = 'youtube', 4, 3)
