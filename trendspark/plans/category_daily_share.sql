-- with base
, per AS (
    SELECT trending_date, country_code, category_name, count(*) AS rows, CAST(sum(views) AS BIGINT) AS views
    FROM fact GROUP BY trending_date, country_code, category_name
)
SELECT trending_date, country_code, category_name, rows,
       rows / CAST(sum(rows) OVER d AS DOUBLE) AS share, views,
       CASE WHEN sum(views) OVER d = 0 THEN NULL ELSE views / CAST(sum(views) OVER d AS DOUBLE) END AS views_share
FROM per
WINDOW d AS (PARTITION BY trending_date, country_code)
