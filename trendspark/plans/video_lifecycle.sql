-- with base
, marked AS (SELECT *, min(trending_date) OVER (PARTITION BY video_id) AS first_date FROM fact)
SELECT video_id, min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date,
       count(*) AS trending_rows, count(DISTINCT country_code) AS countries, max(views) AS peak_views,
       min(CASE WHEN trending_date = first_date THEN country_code END) AS first_country,
       min(CASE WHEN trending_date = first_date THEN days_to_trend END) AS first_days_to_trend
FROM marked GROUP BY video_id
