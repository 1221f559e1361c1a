WITH judged AS (
    SELECT *, CASE WHEN starts_with(crawl_id, 'test_') THEN 'test' WHEN grouped_date < DATE '2024-07-01' THEN 'expired' END
        AS reason
    FROM stored
), compared AS (
    SELECT *, first(row_id) OVER (
        PARTITION BY platform, crawl_id, post_id, reason ORDER BY crawl_date DESC NULLS LAST, row_id DESC) AS survivor
    FROM judged
)
SELECT platform, row_id, post_id, crawl_id, grouped_date,
       coalesce(reason, if(row_id = survivor, 'kept', 'doubled')) AS "action",
       if(reason IS NULL, survivor, NULL) AS kept_row_id
FROM compared
