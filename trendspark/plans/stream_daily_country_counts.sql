-- with base
SELECT trending_date, country_code, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM clean GROUP BY trending_date, country_code
