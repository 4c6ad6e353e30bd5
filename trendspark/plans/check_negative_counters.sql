-- with base
SELECT video_id, country_code, trending_date, views, likes, dislikes, comment_count
FROM fact WHERE least(views, likes, dislikes, comment_count) < 0
