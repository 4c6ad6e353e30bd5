-- with base
, runs AS (
    SELECT *, CAST(load_timestamp AS DATE) AS load_day
    FROM enriched_all WHERE _delivery IN ('raw_videos', 'raw_videos_batch')
), run_max AS (
    SELECT load_day, max(trending_date) AS day_max FROM runs GROUP BY load_day
), bounds AS (
    SELECT load_day, max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM run_max
), kept AS (
    SELECT r.*,
           row_number() OVER (
               PARTITION BY r.load_day, r.video_id, r.country_code, r.trending_date
               ORDER BY r.load_timestamp DESC NULLS LAST, r.views DESC NULLS LAST, r.likes DESC NULLS LAST, r.dislikes DESC NULLS LAST, r.comment_count DESC NULLS LAST, r.engagement_rate ASC NULLS LAST, r.like_ratio ASC NULLS LAST, r.title ASC NULLS LAST, r.title_length ASC NULLS LAST, r.channel_title ASC NULLS LAST, r.category_id ASC NULLS LAST, r.category_name ASC NULLS LAST, r.published_at ASC NULLS LAST, r.description_length ASC NULLS LAST, r.tag_count ASC NULLS LAST, r.comments_disabled ASC NULLS LAST, r.ratings_disabled ASC NULLS LAST) AS rn
    FROM runs r JOIN bounds b ON b.load_day = r.load_day
    WHERE b.bound IS NULL OR r.trending_date > b.bound
)
SELECT md5(concat_ws('-',
           coalesce(CAST(video_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(country_code AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(trending_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trending_video_key,
       video_id, country_code, category_id, trending_date, channel_title, category_name,
       title, publish_date, published_at, days_to_trend, publish_day_of_week,
       publish_day_name, publish_hour, publish_time_of_day, views, likes, dislikes,
       comment_count, engagement_rate, like_ratio, like_rate, dislike_rate, comment_rate,
       title_length, description_length, tag_count, comments_disabled, ratings_disabled,
       view_category, sentiment_category, CAST(load_day AS TIMESTAMP) AS updated_at
FROM kept WHERE rn = 1
