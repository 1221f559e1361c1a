WITH observed AS (
    SELECT * FROM stored
    WHERE account_id IS NOT NULL AND crawl_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY platform, account_id, crawl_date)
), carried AS (
    SELECT platform, account_id, crawl_date,
           {'name': last(nullif(account_name, '') IGNORE NULLS) OVER so_far,
            'verified': last(verified IGNORE NULLS) OVER so_far,
            'followers': last(followers IGNORE NULLS) OVER so_far} AS state
    FROM observed
    WINDOW so_far AS (PARTITION BY platform, account_id ORDER BY crawl_date)
), changed AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY platform, account_id ORDER BY crawl_date) AS is_new
    FROM carried
), versions AS (
    SELECT platform, account_id, state, min(crawl_date) AS valid_from, count(*) AS observations
    FROM (SELECT *, count_if(is_new) OVER (PARTITION BY platform, account_id ORDER BY crawl_date) AS number FROM changed)
    GROUP BY platform, account_id, state, number
)
SELECT platform, account_id, valid_from, lead(valid_from) OVER in_order AS valid_to, state.name AS account_name,
       state.verified AS verified, state.followers AS followers,
       state.followers - lag(state.followers) OVER in_order AS follower_gain, observations
FROM versions
WINDOW in_order AS (PARTITION BY platform, account_id ORDER BY valid_from)
