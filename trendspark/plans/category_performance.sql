-- with base
, named AS (SELECT * FROM enriched WHERE category_name IS NOT NULL)
, day_modes AS (
    SELECT country_code, category_name, publish_day_name AS most_common_publish_day
    FROM (SELECT country_code, category_name, publish_day_name,
                 row_number() OVER (PARTITION BY country_code, category_name ORDER BY count(*) DESC, publish_day_name) AS rn
          FROM named WHERE publish_day_name IS NOT NULL
          GROUP BY country_code, category_name, publish_day_name) WHERE rn = 1
), time_modes AS (
    SELECT country_code, category_name, publish_time_of_day AS most_common_publish_time
    FROM (SELECT country_code, category_name, publish_time_of_day,
                 row_number() OVER (PARTITION BY country_code, category_name ORDER BY count(*) DESC, publish_time_of_day) AS rn
          FROM named GROUP BY country_code, category_name, publish_time_of_day) WHERE rn = 1
), measures AS (
    SELECT country_code, category_name,
           count(DISTINCT video_id) AS total_videos,
           count(DISTINCT channel_title) AS unique_channels,
           count(DISTINCT trending_date) AS days_on_trending,
           CAST(sum(views) AS BIGINT) AS total_views, avg(views) AS avg_views, max(views) AS max_views,
           quantile_cont(views, 0.5) AS median_views, quantile_cont(views, 0.75) AS p75_views,
           quantile_cont(views, 0.9) AS p90_views,
           avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio,
           avg(like_rate) AS avg_like_rate, avg(dislike_rate) AS avg_dislike_rate,
           avg(comment_rate) AS avg_comment_rate,
           avg(days_to_trend) AS avg_days_to_trend, avg(title_length) AS avg_title_length,
           avg(description_length) AS avg_description_length, avg(tag_count) AS avg_tag_count,
           avg(CASE WHEN views >= 5000000 THEN 1.0 ELSE 0.0 END) AS viral_rate,
           avg(CASE WHEN sentiment_category = 'Excellent' THEN 1.0 ELSE 0.0 END) AS excellent_sentiment_rate,
           avg(CASE WHEN comments_disabled THEN 1.0 ELSE 0.0 END) AS pct_comments_disabled,
           avg(CASE WHEN ratings_disabled THEN 1.0 ELSE 0.0 END) AS pct_ratings_disabled
    FROM named GROUP BY country_code, category_name
), scored AS (
    SELECT m.*, d.most_common_publish_day, t.most_common_publish_time,
           CAST(rank() OVER (PARTITION BY m.country_code ORDER BY m.total_views DESC NULLS FIRST) AS INTEGER) AS views_rank,
           CAST(rank() OVER (PARTITION BY m.country_code ORDER BY round(m.avg_engagement_rate, 12) DESC NULLS FIRST) AS INTEGER) AS engagement_rank,
           CAST(rank() OVER (PARTITION BY m.country_code ORDER BY m.total_videos DESC NULLS FIRST) AS INTEGER) AS volume_rank,
           CASE WHEN max(m.total_views) OVER (PARTITION BY m.country_code) = 0 THEN NULL
                ELSE CAST(m.total_views AS DOUBLE) * 100.0 / max(m.total_views) OVER (PARTITION BY m.country_code) END AS views_score,
           m.avg_engagement_rate * 1000.0 AS engagement_score,
           CASE WHEN max(m.total_videos) OVER (PARTITION BY m.country_code) = 0 THEN NULL
                ELSE CAST(m.total_videos AS DOUBLE) * 100.0 / max(m.total_videos) OVER (PARTITION BY m.country_code) END AS volume_score
    FROM measures m
    LEFT JOIN day_modes d ON d.country_code IS NOT DISTINCT FROM m.country_code AND d.category_name = m.category_name
    LEFT JOIN time_modes t ON t.country_code IS NOT DISTINCT FROM m.country_code AND t.category_name = m.category_name
)
SELECT md5(concat_ws('-', coalesce(country_code, '_dbt_utils_surrogate_key_null_'),
                          coalesce(category_name, '_dbt_utils_surrogate_key_null_'))) AS category_perf_key,
       country_code, category_name, total_videos, unique_channels, days_on_trending, total_views,
       avg_views, max_views, median_views, p75_views, p90_views, avg_engagement_rate,
       avg_like_ratio, avg_like_rate, avg_dislike_rate, avg_comment_rate,
       most_common_publish_day, most_common_publish_time, avg_days_to_trend, avg_title_length,
       avg_description_length, avg_tag_count, viral_rate, excellent_sentiment_rate,
       pct_comments_disabled, pct_ratings_disabled, views_rank, engagement_rank, volume_rank,
       views_score, engagement_score, volume_score,
       0.5 * views_score + 0.3 * engagement_score + 0.2 * volume_score AS overall_performance_score,
       TIMESTAMP '2021-07-01 00:00:00' AS updated_at
FROM scored
