-- with base
, channels AS (
    SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views,
           count(DISTINCT video_id) AS videos, count(DISTINCT country_code) AS countries
    FROM fact GROUP BY channel_title
)
SELECT channel_title, total_views, videos, countries,
       CAST(rank() OVER (ORDER BY total_views DESC NULLS FIRST) AS INTEGER) AS views_rank,
       CAST(rank() OVER (ORDER BY countries DESC NULLS FIRST) AS INTEGER) AS reach_rank
FROM channels
