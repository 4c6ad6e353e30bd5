-- with base
, profile AS (
    SELECT trending_date AS metric_date,
           count(*) AS total_records,
           count(DISTINCT video_id) AS unique_videos,
           count(DISTINCT channel_title) AS unique_channels,
           count(DISTINCT country_code) AS unique_countries,
           count(*) FILTER (WHERE views = 0) AS zero_view_count,
           count(*) FILTER (WHERE likes = 0 AND dislikes = 0) AS no_engagement_count,
           count(*) FILTER (WHERE comments_disabled) AS comments_disabled_count,
           avg(views) AS avg_views, stddev_samp(views) AS stddev_views,
           min(views) AS min_views, max(views) AS max_views,
           quantile_cont(views, 0.5) AS median_views,
           avg(engagement_rate) AS avg_engagement_rate,
           count(*) FILTER (WHERE days_to_trend < 0) AS negative_days_to_trend_count
    FROM enriched
    GROUP BY trending_date
)
SELECT metric_date, total_records, unique_videos, unique_channels, unique_countries,
       zero_view_count, no_engagement_count, comments_disabled_count, avg_views, stddev_views,
       min_views, max_views, median_views, avg_engagement_rate, negative_days_to_trend_count,
       TIMESTAMP '2021-07-01 00:00:00' AS calculated_at,
       zero_view_count > 0.05 * total_records AS high_zero_views_flag,
       no_engagement_count > 0.1 * total_records AS high_no_engagement_flag,
       negative_days_to_trend_count > 0 AS data_integrity_issue,
       coalesce(total_records < 0.5 * lag(total_records) OVER (ORDER BY metric_date), false) AS volume_drop_flag
FROM profile
