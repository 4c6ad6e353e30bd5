-- with base
SELECT e.video_id, e.country_code, e.category_id, l.category_name, e.trending_date,
       e.published_at, e.publish_date, e.title, e.channel_title, e.description, e.tags,
       e.thumbnail_link, e.title_length, e.description_length, e.tag_count, e.days_to_trend,
       e.views, e.likes, e.dislikes, e.comment_count, e.engagement_rate, e.like_ratio,
       e.comments_disabled, e.ratings_disabled, e.like_rate, e.dislike_rate, e.comment_rate,
       e.publish_day_of_week, e.publish_day_name, e.publish_hour, e.publish_time_of_day,
       e.view_category, e.sentiment_category, e.load_timestamp
FROM enriched e
LEFT JOIN flat l ON l.category_id = e.category_id
