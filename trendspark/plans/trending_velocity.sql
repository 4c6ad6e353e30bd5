-- with base
, steps AS (
    SELECT video_id, country_code, trending_date, views,
           lag(trending_date) OVER w AS previous_date, lag(views) OVER w AS previous_views
    FROM fact
    WINDOW w AS (PARTITION BY video_id, country_code ORDER BY trending_date)
)
SELECT video_id, country_code, trending_date, previous_date,
       CAST(date_diff('day', previous_date, trending_date) AS INTEGER) AS days_elapsed,
       views - previous_views AS views_gained,
       (views - previous_views) / CAST(date_diff('day', previous_date, trending_date) AS DOUBLE) AS views_per_day
FROM steps WHERE previous_date IS NOT NULL
