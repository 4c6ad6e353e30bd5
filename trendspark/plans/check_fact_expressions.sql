-- with base
SELECT trending_video_key, views, likes, engagement_rate
FROM fact
WHERE NOT (coalesce(views >= 0, true) AND coalesce(likes >= 0, true) AND coalesce(engagement_rate >= 0, true))
