-- The JSON objects of supported crawls, with their id and upload date.
SELECT *,
       texts[if(platform = 'facebook', 'post_id', 'id')] AS post_id,
       texts[CASE platform WHEN 'facebook' THEN 'date_posted' WHEN 'tiktok' THEN 'createTimeISO' ELSE 'date' END]
           AS date_field,
       if(contains(date_field, 'T'), split_part(date_field, 'T', 1), date_field[:10]) AS date_head,
       if(regexp_full_match(date_head, '\d{4}-\d\d-\d\d'), try_cast(date_head AS DATE), NULL) AS upload_date
FROM records JOIN crawls USING (crawl_id)
WHERE is_object AND platform IN ('facebook', 'tiktok', 'youtube')
