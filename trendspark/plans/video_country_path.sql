-- with base
, firsts AS (
    SELECT video_id, country_code, min(trending_date) AS first_date
    FROM fact GROUP BY video_id, country_code
)
SELECT video_id,
       coalesce(list(country_code ORDER BY first_date, country_code) FILTER (WHERE country_code IS NOT NULL), []) AS path,
       coalesce(list(first_date ORDER BY first_date, country_code) FILTER (WHERE country_code IS NOT NULL), []) AS first_dates,
       CAST(count(country_code) AS INTEGER) AS markets
FROM firsts GROUP BY video_id
