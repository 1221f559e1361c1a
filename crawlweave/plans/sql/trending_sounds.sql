WITH videos AS (
    SELECT * FROM tiktok_posts
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY crawl_date DESC NULLS LAST, row_id DESC) = 1
), weekly AS (
    SELECT date_trunc('week', grouped_date)::DATE AS week_start, music_id, min(nullif(music_title, '')) AS music_title,
           count(*) AS videos, count(DISTINCT user_profile_id) AS authors, sum(coalesce(play_count, 0))::BIGINT AS plays
    FROM videos
    WHERE music_id <> ''
    GROUP BY 1, 2
)
SELECT week_start, music_id,
       (row_number() OVER (PARTITION BY week_start ORDER BY videos DESC, plays DESC, music_id))::INT AS sound_rank,
       music_title, videos, authors, plays, min(week_start) OVER (PARTITION BY music_id) AS first_week
FROM weekly
QUALIFY sound_rank <= 10
