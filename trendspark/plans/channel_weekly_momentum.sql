-- with base
, weekly AS (
    SELECT channel_title, CAST(isoyear(trending_date) AS INTEGER) AS iso_year,
           CAST(week(trending_date) AS INTEGER) AS iso_week,
           CAST(date_trunc('week', trending_date) AS DATE) AS week_start,
           CAST(sum(views) AS BIGINT) AS views, count(DISTINCT video_id) AS videos
    FROM fact GROUP BY ALL
)
SELECT channel_title, iso_year, iso_week, views, videos,
       lag(views) OVER w AS prev_views,
       views - lag(views) OVER w AS views_change,
       CAST(date_diff('day', lag(week_start) OVER w, week_start) / 7 AS INTEGER) AS weeks_gap
FROM weekly
WINDOW w AS (PARTITION BY channel_title ORDER BY week_start)
