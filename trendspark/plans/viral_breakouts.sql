-- with base
, marked AS (
    SELECT *, min(CASE WHEN views >= 10000000 THEN trending_date END) OVER (PARTITION BY video_id, country_code) AS breakout_date
    FROM fact
)
SELECT video_id, country_code, any_value(breakout_date) AS breakout_date,
       max(CASE WHEN trending_date = breakout_date THEN views END) AS views,
       min(trending_date) AS first_trending_date,
       count(*) FILTER (WHERE trending_date < breakout_date) AS days_before
FROM marked WHERE breakout_date IS NOT NULL
GROUP BY video_id, country_code
