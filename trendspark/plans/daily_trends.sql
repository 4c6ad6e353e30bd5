-- with base
, daily AS (
    SELECT trending_date, country_code,
           count(DISTINCT video_id) AS videos_trending,
           count(DISTINCT channel_title) AS unique_channels,
           count(DISTINCT category_id) AS unique_categories,
           CAST(sum(views) AS BIGINT) AS total_views, avg(views) AS avg_views,
           max(views) AS max_views, min(views) AS min_views,
           CAST(sum(likes) AS BIGINT) AS total_likes, CAST(sum(dislikes) AS BIGINT) AS total_dislikes,
           CAST(sum(comment_count) AS BIGINT) AS total_comments,
           avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio,
           CAST(count(*) FILTER (WHERE view_category = 'Viral (10M+)') AS BIGINT) AS viral_videos,
           CAST(count(*) FILTER (WHERE view_category = 'Very High (5M-10M)') AS BIGINT) AS very_high_videos,
           CAST(count(*) FILTER (WHERE view_category = 'High (1M-5M)') AS BIGINT) AS high_videos,
           CAST(count(*) FILTER (WHERE view_category = 'Medium (100K-1M)') AS BIGINT) AS medium_videos,
           CAST(count(*) FILTER (WHERE view_category = 'Low (<100K)') AS BIGINT) AS low_videos,
           avg(CASE WHEN sentiment_category = 'Excellent' THEN 1.0 ELSE 0.0 END) AS pct_excellent_sentiment,
           avg(CASE WHEN sentiment_category = 'Good' THEN 1.0 ELSE 0.0 END) AS pct_good_sentiment,
           avg(CASE WHEN sentiment_category = 'Average' THEN 1.0 ELSE 0.0 END) AS pct_average_sentiment,
           avg(CASE WHEN sentiment_category = 'Poor' THEN 1.0 ELSE 0.0 END) AS pct_poor_sentiment,
           avg(title_length) AS avg_title_length, avg(description_length) AS avg_description_length,
           avg(tag_count) AS avg_tag_count, avg(days_to_trend) AS avg_days_to_trend,
           avg(CASE WHEN comments_disabled THEN 1.0 ELSE 0.0 END) AS pct_comments_disabled,
           avg(CASE WHEN ratings_disabled THEN 1.0 ELSE 0.0 END) AS pct_ratings_disabled
    FROM enriched
    GROUP BY trending_date, country_code
)
SELECT md5(concat_ws('-', coalesce(CAST(trending_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(country_code, '_dbt_utils_surrogate_key_null_'))) AS daily_trend_key,
       *,
       lag(videos_trending) OVER w AS prev_day_videos,
       videos_trending - lag(videos_trending) OVER w AS video_count_change,
       lag(avg_views) OVER w AS prev_day_avg_views,
       avg_views - lag(avg_views) OVER w AS avg_views_change,
       avg(videos_trending) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS videos_7day_ma,
       avg(avg_views) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS views_7day_ma,
       strftime(trending_date, '%a') AS day_name,
       CAST(dayofweek(trending_date) AS INTEGER) AS day_of_week,
       CAST(week(trending_date) AS INTEGER) AS week_number,
       CAST(month(trending_date) AS INTEGER) AS month_number,
       strftime(trending_date, '%b') AS month_name,
       TIMESTAMP '2021-07-01 00:00:00' AS updated_at
FROM daily
WINDOW w AS (PARTITION BY country_code ORDER BY trending_date)
