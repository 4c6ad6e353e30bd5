-- with base
, anchored AS (
    SELECT video_id, country_code, trending_date, views,
           trending_date - CAST(row_number() OVER (PARTITION BY video_id, country_code ORDER BY trending_date) AS INTEGER) AS anchor
    FROM fact
)
SELECT video_id, country_code, min(trending_date) AS run_start, max(trending_date) AS run_end,
       CAST(date_diff('day', min(trending_date), max(trending_date)) + 1 AS INTEGER) AS run_days,
       arg_min(views, trending_date) AS views_start, arg_max(views, trending_date) AS views_end,
       arg_max(views, trending_date) - arg_min(views, trending_date) AS views_growth
FROM anchored GROUP BY video_id, country_code, anchor
