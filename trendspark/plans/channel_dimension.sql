-- with base
, measures AS (
    SELECT channel_title,
           count(DISTINCT video_id) AS total_videos,
           count(DISTINCT trending_date) AS total_trending_days,
           count(DISTINCT country_code) AS countries_reached,
           count(DISTINCT category_id) AS categories_used,
           CAST(sum(views) AS BIGINT) AS total_views, avg(views) AS avg_views, max(views) AS max_views,
           CAST(sum(likes) AS BIGINT) AS total_likes, avg(likes) AS avg_likes,
           CAST(sum(dislikes) AS BIGINT) AS total_dislikes, avg(dislikes) AS avg_dislikes,
           CAST(sum(comment_count) AS BIGINT) AS total_comments, avg(comment_count) AS avg_comments,
           avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio,
           avg(like_rate) AS avg_like_rate, avg(comment_rate) AS avg_comment_rate,
           avg(days_to_trend) AS avg_days_to_trend, min(days_to_trend) AS min_days_to_trend,
           avg(title_length) AS avg_title_length, avg(description_length) AS avg_description_length,
           avg(tag_count) AS avg_tag_count,
           avg(CASE WHEN comments_disabled THEN 1.0 ELSE 0.0 END) AS pct_comments_disabled,
           avg(CASE WHEN ratings_disabled THEN 1.0 ELSE 0.0 END) AS pct_ratings_disabled,
           min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date
    FROM enriched
    GROUP BY channel_title
), modes AS (
    SELECT channel_title, category_name AS primary_category
    FROM (
        SELECT channel_title, category_name,
               row_number() OVER (PARTITION BY channel_title ORDER BY count(*) DESC, category_name) AS rn
        FROM enriched WHERE category_name IS NOT NULL
        GROUP BY channel_title, category_name
    ) WHERE rn = 1
)
SELECT md5(coalesce(m.channel_title, '_dbt_utils_surrogate_key_null_')) AS channel_key,
       m.channel_title, m.* EXCLUDE (channel_title, first_trending_date, last_trending_date),
       m.first_trending_date, m.last_trending_date,
       CAST(date_diff('day', m.first_trending_date, m.last_trending_date) AS INTEGER) AS trending_span_days,
       d.primary_category,
       CASE WHEN m.avg_views >= 5000000 THEN 'Top Tier' WHEN m.avg_views >= 1000000 THEN 'High Performer'
            WHEN m.avg_views >= 100000 THEN 'Mid Performer' ELSE 'Growing' END AS channel_tier,
       TIMESTAMP '2021-07-01 00:00:00' AS updated_at
FROM measures m
LEFT JOIN modes d ON d.channel_title IS NOT DISTINCT FROM m.channel_title
