WITH votes AS (
    SELECT platform, row_id, lang, count(*) AS hits
    FROM stored_words JOIN lexicon USING (word)
    WHERE is_stopword
    GROUP BY platform, row_id, lang
    QUALIFY rank() OVER (PARTITION BY platform, row_id ORDER BY hits DESC) = 1
)
SELECT platform, row_id, if(count(lang) = 1, min(lang), 'unknown') AS language, coalesce(max(hits), 0) AS stopword_hits,
       coalesce(max(len(regexp_extract_all(lower(post_text), '\p{L}+'))), 0) AS token_count
FROM stored LEFT JOIN votes USING (platform, row_id)
GROUP BY platform, row_id
