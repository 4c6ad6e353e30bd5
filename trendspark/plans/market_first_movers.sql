-- with base
, firsts AS (
    SELECT video_id, country_code, min(trending_date) AS first_date
    FROM fact WHERE country_code IS NOT NULL GROUP BY video_id, country_code
), spread AS (
    SELECT *, min(first_date) OVER (PARTITION BY video_id) AS video_first,
           count(*) OVER (PARTITION BY video_id) AS markets
    FROM firsts
)
SELECT video_id, country_code, first_date, markets,
       CAST(date_diff('day', video_first, first_date) AS INTEGER) AS days_after_first,
       first_date = video_first AS first_mover
FROM spread WHERE markets >= 2
