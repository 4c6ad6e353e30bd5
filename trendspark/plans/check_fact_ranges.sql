-- with base
SELECT trending_video_key, 'views_range' AS rule, CAST(views AS DOUBLE) AS value, 'error' AS severity
FROM fact WHERE views < 0 OR views > 1e9
UNION ALL
SELECT trending_video_key, 'engagement_range', engagement_rate, 'warn'
FROM fact WHERE engagement_rate < 0 OR engagement_rate > 1
