-- with base
, named AS (SELECT * FROM enriched WHERE category_name IS NOT NULL)
SELECT md5(concat_ws('-', coalesce(CAST(category_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(country_code, '_dbt_utils_surrogate_key_null_'))) AS category_key,
       category_id, category_name, country_code,
       count(DISTINCT video_id) AS total_videos,
       count(DISTINCT channel_title) AS unique_channels,
       count(DISTINCT trending_date) AS total_trending_days,
       CAST(sum(views) AS BIGINT) AS total_views, avg(views) AS avg_views, max(views) AS max_views,
       quantile_cont(views, 0.5) AS median_views,
       CAST(sum(likes) AS BIGINT) AS total_likes, avg(likes) AS avg_likes,
       CAST(sum(dislikes) AS BIGINT) AS total_dislikes, avg(dislikes) AS avg_dislikes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments, avg(comment_count) AS avg_comments,
       avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio,
       avg(like_rate) AS avg_like_rate, avg(comment_rate) AS avg_comment_rate,
       avg(title_length) AS avg_title_length, avg(description_length) AS avg_description_length,
       avg(tag_count) AS avg_tag_count, avg(days_to_trend) AS avg_days_to_trend,
       avg(CASE WHEN comments_disabled THEN 1.0 ELSE 0.0 END) AS pct_comments_disabled,
       avg(CASE WHEN ratings_disabled THEN 1.0 ELSE 0.0 END) AS pct_ratings_disabled,
       CASE WHEN avg(views) >= 5000000 THEN 'High Performing' WHEN avg(views) >= 1000000 THEN 'Medium Performing'
            ELSE 'Standard' END AS category_performance_tier,
       TIMESTAMP '2021-07-01 00:00:00' AS updated_at
FROM named
GROUP BY category_id, category_name, country_code
