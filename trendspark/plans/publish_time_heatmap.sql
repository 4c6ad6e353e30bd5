-- with base
, firsts AS (
    SELECT video_id, country_code, publish_day_of_week, publish_time_of_day
    FROM (SELECT *, row_number() OVER (PARTITION BY video_id, country_code ORDER BY trending_date) AS rn FROM fact)
    WHERE rn = 1
), cells AS (
    SELECT country_code, publish_day_of_week, publish_time_of_day, count(*) AS videos
    FROM firsts GROUP BY ALL
)
SELECT *, videos / CAST(sum(videos) OVER (PARTITION BY country_code) AS DOUBLE) AS share FROM cells
