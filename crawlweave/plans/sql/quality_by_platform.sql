SELECT platform, count(*) AS total_posts, min(grouped_date) AS earliest_date, max(grouped_date) AS latest_date,
       avg(score) AS avg_quality_score
FROM stored
GROUP BY platform
