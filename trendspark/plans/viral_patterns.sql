-- with base
, slots AS (
    SELECT country_code, category_name, publish_day_name, publish_time_of_day,
           count(DISTINCT video_id) AS viral_video_count,
           count(DISTINCT channel_title) AS channels_with_viral,
           count(*) AS videos_in_timeframe,
           avg(views) AS avg_viral_views, avg(likes) AS avg_viral_likes,
           avg(engagement_rate) AS avg_viral_engagement, avg(like_ratio) AS avg_viral_like_ratio,
           avg(comment_rate) AS avg_viral_comment_rate, avg(title_length) AS avg_title_length,
           avg(description_length) AS avg_description_length, avg(tag_count) AS avg_tag_count,
           avg(days_to_trend) AS avg_days_to_trend,
           avg(CASE WHEN comments_disabled THEN 1.0 ELSE 0.0 END) AS pct_comments_disabled,
           avg(CASE WHEN ratings_disabled THEN 1.0 ELSE 0.0 END) AS pct_ratings_disabled
    FROM enriched WHERE views >= 5000000
    GROUP BY country_code, category_name, publish_day_name, publish_time_of_day
), ranked AS (
    SELECT *,
           CAST(rank() OVER (PARTITION BY country_code, category_name ORDER BY videos_in_timeframe DESC) AS INTEGER) AS timing_rank,
           CAST(videos_in_timeframe AS DOUBLE) / sum(videos_in_timeframe) OVER (PARTITION BY country_code, category_name) AS timing_success_rate
    FROM slots
)
SELECT md5(concat_ws('-', coalesce(country_code, '_dbt_utils_surrogate_key_null_'),
                          coalesce(category_name, '_dbt_utils_surrogate_key_null_'),
                          coalesce(publish_day_name, '_dbt_utils_surrogate_key_null_'),
                          coalesce(publish_time_of_day, '_dbt_utils_surrogate_key_null_'))) AS viral_pattern_key,
       country_code, category_name, viral_video_count, channels_with_viral, publish_day_name,
       publish_time_of_day, videos_in_timeframe, avg_viral_views, avg_viral_likes,
       avg_viral_engagement, avg_viral_like_ratio, avg_viral_comment_rate, avg_title_length,
       avg_description_length, avg_tag_count, avg_days_to_trend, pct_comments_disabled,
       pct_ratings_disabled, timing_rank, timing_success_rate,
       TIMESTAMP '2021-07-01 00:00:00' AS updated_at
FROM ranked WHERE videos_in_timeframe >= 3
