-- with base
, ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY video_id, country_code, trending_date
               ORDER BY load_timestamp DESC NULLS LAST, (_delivery = 'raw_videos_batch') DESC,
                        views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, comment_count DESC NULLS LAST, engagement_rate ASC NULLS LAST, like_ratio ASC NULLS LAST, title ASC NULLS LAST, title_length ASC NULLS LAST, channel_title ASC NULLS LAST, category_id ASC NULLS LAST, category_name ASC NULLS LAST, published_at ASC NULLS LAST, description_length ASC NULLS LAST, tag_count ASC NULLS LAST, comments_disabled ASC NULLS LAST, ratings_disabled ASC NULLS LAST) AS pick
    FROM delivery_fact WHERE _delivery IN ('raw_videos', 'raw_videos_batch')
)
SELECT * EXCLUDE (_delivery, load_timestamp, pick) FROM ranked WHERE pick = 1
