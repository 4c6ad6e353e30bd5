-- with base
, firsts AS (
    SELECT video_id, country_code, days_to_trend
    FROM (SELECT *, row_number() OVER (PARTITION BY video_id, country_code ORDER BY trending_date) AS rn FROM fact)
    WHERE rn = 1
)
SELECT country_code, count(*) AS videos,
       quantile_cont(days_to_trend, 0.5) AS median_days, quantile_cont(days_to_trend, 0.9) AS p90_days,
       max(days_to_trend) AS max_days,
       avg(CASE WHEN days_to_trend < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM firsts GROUP BY country_code
