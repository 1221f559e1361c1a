WITH timed AS (
    SELECT *,
           regexp_extract(duration, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$', ['h', 'm', 's']) AS period,
           regexp_extract(duration, '^(?:(\d+):)?(\d+):(\d+)$', ['h', 'm', 's']) AS clock,
           concat('0', period['h'], clock['h'])::BIGINT * 3600 + concat('0', period['m'], clock['m'])::BIGINT * 60
               + concat('0', period['s'], clock['s'])::BIGINT AS seconds
    FROM youtube_videos
)
SELECT 'youtube' AS platform, count(*) AS total_posts, min(grouped_date) AS earliest_date,
       max(grouped_date) AS latest_date, avg(coalesce(like_count, 0) + coalesce(comment_count, 0)) AS avg_engagement,
       avg(view_count) AS avg_view_count, avg(like_count) AS avg_like_count, avg(comment_count) AS avg_comment_count,
       count(DISTINCT channel_name) AS unique_channels, count(*) FILTER (channel_verified) AS verified_posts,
       count(*) FILTER (seconds BETWEEN 1 AND 60) AS shorts, avg(seconds) AS avg_duration_seconds,
       avg(length(title)) AS avg_title_length
FROM timed
