WITH folders AS (
    SELECT crawl_id, platform, coalesce(nullif(competitor, ''), 'unknown') AS competitor,
           coalesce(nullif(brand, ''), 'unknown') AS brand, coalesce(nullif(category, ''), 'unknown') AS category,
           coalesce(strftime(upload_date, '%Y'), 'unknown') AS "year",
           coalesce(strftime(upload_date, '%m'), 'unknown') AS "month",
           coalesce(strftime(upload_date, '%d'), 'unknown') AS "day", count(*) AS record_count
    FROM usable
    GROUP BY ALL
)
SELECT *, count(*) OVER crawl AS crawl_groups, (sum(record_count) OVER crawl)::BIGINT AS crawl_records
FROM folders
WINDOW crawl AS (PARTITION BY crawl_id)
