WITH snapshots AS (
    SELECT * FROM stored
    WHERE crawl_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY platform, post_id, crawl_date ORDER BY row_id DESC) = 1
)
SELECT platform, post_id, crawl_date, lag(crawl_date) OVER history AS previous_crawl_date, engagement,
       engagement - lag(engagement) OVER history AS engagement_gain, "views" - lag("views") OVER history AS view_gain,
       engagement_gain / ((epoch_us(crawl_date) - epoch_us(previous_crawl_date)) / 3.6e9) AS gain_per_hour
FROM snapshots
WINDOW history AS (PARTITION BY platform, post_id ORDER BY crawl_date)
QUALIFY previous_crawl_date IS NOT NULL
