-- with base
, per AS (
    SELECT country_code, channel_title, CAST(sum(views) AS BIGINT) AS total_views,
           count(DISTINCT video_id) AS videos
    FROM fact GROUP BY country_code, channel_title
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY country_code ORDER BY total_views DESC NULLS FIRST) AS INTEGER) AS views_rank
    FROM per
)
SELECT * FROM ranked WHERE views_rank <= 10
