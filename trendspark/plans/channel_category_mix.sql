-- with base
, per AS (
    SELECT channel_title, category_name, count(*) AS rows, count(DISTINCT video_id) AS videos,
           CAST(sum(views) AS BIGINT) AS views
    FROM fact GROUP BY channel_title, category_name
)
SELECT channel_title, category_name, rows, videos, views,
       rows / CAST(sum(rows) OVER c AS DOUBLE) AS row_share,
       CASE WHEN sum(views) OVER c = 0 THEN NULL ELSE views / CAST(sum(views) OVER c AS DOUBLE) END AS view_share
FROM per
WINDOW c AS (PARTITION BY channel_title)
