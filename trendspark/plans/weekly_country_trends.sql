-- with base
SELECT country_code, CAST(isoyear(trending_date) AS INTEGER) AS iso_year,
       CAST(week(trending_date) AS INTEGER) AS iso_week,
       count(DISTINCT trending_date) AS days, count(*) AS trending_rows,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
       CAST(sum(views) AS BIGINT) AS total_views, avg(engagement_rate) AS avg_engagement_rate
FROM fact GROUP BY ALL
