-- with base
, modes AS (
    SELECT channel_title, country_code, category_name AS primary_category
    FROM (SELECT channel_title, country_code, category_name,
                 row_number() OVER (PARTITION BY channel_title, country_code ORDER BY count(*) DESC, category_name) AS rn
          FROM enriched WHERE category_name IS NOT NULL
          GROUP BY channel_title, country_code, category_name) WHERE rn = 1
), pairs AS (
    SELECT channel_title, country_code,
           count(DISTINCT video_id) AS videos_count,
           count(DISTINCT trending_date) AS trending_days,
           CAST(sum(views) AS BIGINT) AS total_views, avg(views) AS avg_views, max(views) AS max_views,
           CAST(sum(likes) AS BIGINT) AS total_likes, CAST(sum(dislikes) AS BIGINT) AS total_dislikes,
           CAST(sum(comment_count) AS BIGINT) AS total_comments,
           avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio,
           count(DISTINCT category_id) AS categories_used,
           count(*) FILTER (WHERE views >= 10000000) AS viral_videos,
           avg(days_to_trend) AS avg_days_to_trend
    FROM enriched GROUP BY channel_title, country_code
), globals AS (
    SELECT p.*, m.primary_category,
           count(p.country_code) OVER c AS countries_reached,
           CAST(sum(p.videos_count) OVER c AS BIGINT) AS total_global_videos,
           CAST(sum(p.total_views) OVER c AS BIGINT) AS total_global_views,
           avg(p.avg_views) OVER c AS avg_global_views,
           avg(p.avg_engagement_rate) OVER c AS avg_global_engagement,
           CAST(sum(p.viral_videos) OVER c AS BIGINT) AS total_viral_videos
    FROM pairs p
    LEFT JOIN modes m ON m.channel_title IS NOT DISTINCT FROM p.channel_title
                     AND m.country_code IS NOT DISTINCT FROM p.country_code
    WINDOW c AS (PARTITION BY p.channel_title)
)
SELECT md5(concat_ws('-', coalesce(channel_title, '_dbt_utils_surrogate_key_null_'),
                          coalesce(country_code, '_dbt_utils_surrogate_key_null_'))) AS channel_ranking_key,
       channel_title, country_code, videos_count, trending_days, total_views, avg_views, max_views,
       total_likes, total_dislikes, total_comments, avg_engagement_rate, avg_like_ratio,
       categories_used, primary_category, viral_videos, avg_days_to_trend, countries_reached,
       total_global_videos, total_global_views, avg_global_views, avg_global_engagement,
       total_viral_videos,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY total_views DESC NULLS FIRST) AS INTEGER) AS country_views_rank,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY videos_count DESC NULLS FIRST) AS INTEGER) AS country_volume_rank,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY round(avg_engagement_rate, 12) DESC NULLS FIRST) AS INTEGER) AS country_engagement_rank,
       CAST(rank() OVER (ORDER BY total_global_views DESC NULLS FIRST) AS INTEGER) AS global_views_rank,
       CAST(rank() OVER (ORDER BY total_global_videos DESC NULLS FIRST) AS INTEGER) AS global_volume_rank,
       CAST(rank() OVER (ORDER BY countries_reached DESC NULLS FIRST) AS INTEGER) AS global_reach_rank,
       CASE WHEN total_views >= 100000000 THEN 'Mega' WHEN total_views >= 50000000 THEN 'Large'
            WHEN total_views >= 10000000 THEN 'Medium' WHEN total_views >= 1000000 THEN 'Small'
            ELSE 'Micro' END AS channel_size_tier,
       CAST(trending_days AS DOUBLE) / total_global_videos AS consistency_score,
       TIMESTAMP '2021-07-01 00:00:00' AS updated_at
FROM (SELECT * REPLACE (
        CASE WHEN channel_title IS NOT NULL THEN countries_reached END AS countries_reached,
        CASE WHEN channel_title IS NOT NULL THEN total_global_videos END AS total_global_videos,
        CASE WHEN channel_title IS NOT NULL THEN total_global_views END AS total_global_views,
        CASE WHEN channel_title IS NOT NULL THEN avg_global_views END AS avg_global_views,
        CASE WHEN channel_title IS NOT NULL THEN avg_global_engagement END AS avg_global_engagement,
        CASE WHEN channel_title IS NOT NULL THEN total_viral_videos END AS total_viral_videos)
      FROM globals)
