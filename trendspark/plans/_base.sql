delivered AS (
    SELECT *, 'raw_videos' AS _delivery FROM raw_videos
    UNION ALL BY NAME
    SELECT *, 'raw_videos_batch' AS _delivery FROM raw_videos_batch
    UNION ALL BY NAME
    SELECT *, 'raw_videos_wide' AS _delivery FROM raw_videos_wide
),
clean_all AS (
    SELECT
        _delivery,
        video_id,
        country_code,
        category_id,
        CAST(strptime(trending_date, '%y.%d.%m') AS DATE) AS trending_date,
        publish_time AS published_at,
        CAST(publish_time AS DATE) AS publish_date,
        trim(title) AS title,
        trim(channel_title) AS channel_title,
        coalesce(trim(description), '') AS description,
        coalesce(trim(tags), '') AS tags,
        thumbnail_link,
        coalesce(views, 0) AS views,
        coalesce(likes, 0) AS likes,
        coalesce(dislikes, 0) AS dislikes,
        coalesce(comment_count, 0) AS comment_count,
        coalesce(comments_disabled, false) AS comments_disabled,
        coalesce(ratings_disabled, false) AS ratings_disabled,
        coalesce(video_error_or_removed, false) AS video_error_or_removed,
        load_timestamp,
        CASE WHEN views > 0 THEN (CAST(likes AS DOUBLE) + CAST(dislikes AS DOUBLE)) / CAST(views AS DOUBLE) ELSE 0.0 END AS engagement_rate,
        CASE WHEN CAST(likes AS DOUBLE) + CAST(dislikes AS DOUBLE) > 0
             THEN CAST(likes AS DOUBLE) / (CAST(likes AS DOUBLE) + CAST(dislikes AS DOUBLE)) END AS like_ratio,
        CAST(date_diff('day', CAST(publish_time AS DATE), CAST(strptime(trending_date, '%y.%d.%m') AS DATE)) AS INTEGER) AS days_to_trend,
        CAST(CASE WHEN tags IS NULL THEN NULL
                  WHEN tags IN ('[none]', '') THEN 0
                  ELSE len(string_split(tags, '|')) END AS INTEGER) AS tag_count,
        CAST(length(title) AS INTEGER) AS title_length,
        CAST(length(description) AS INTEGER) AS description_length
    FROM delivered
    WHERE video_id IS NOT NULL AND video_error_or_removed = false
),
clean AS (SELECT * EXCLUDE (_delivery) FROM clean_all WHERE _delivery = 'raw_videos'),
category_items AS (
    SELECT country_code, load_timestamp,
           unnest(CAST(json_extract(category_data, '$.items') AS JSON[])) AS item
    FROM raw_categories
),
flat AS (
    SELECT
        country_code,
        CAST(json_extract_string(item, '$.id') AS BIGINT) AS category_id,
        trim(json_extract_string(item, '$.snippet.title')) AS category_name,
        coalesce(CAST(json_extract_string(item, '$.snippet.assignable') AS BOOLEAN), true) AS is_assignable,
        load_timestamp
    FROM category_items
    WHERE json_extract_string(item, '$.id') IS NOT NULL
),
own_names AS (
    SELECT country_code, category_id, category_name
    FROM (
        SELECT country_code, category_id, load_timestamp, min(category_name) AS category_name,
               row_number() OVER (PARTITION BY country_code, category_id ORDER BY load_timestamp DESC) AS rn
        FROM flat
        GROUP BY country_code, category_id, load_timestamp
    )
    WHERE rn = 1
),
fallback_names AS (
    SELECT category_id, min(category_name) AS fallback_name FROM flat GROUP BY category_id
),
labelled AS (
    SELECT
        c.*,
        CASE WHEN o.category_id IS NOT NULL THEN o.category_name ELSE f.fallback_name END AS category_name_resolved,
        CASE WHEN c.views > 0 THEN CAST(c.likes AS DOUBLE) / CAST(c.views AS DOUBLE) ELSE 0.0 END AS like_rate,
        CASE WHEN c.views > 0 THEN CAST(c.dislikes AS DOUBLE) / CAST(c.views AS DOUBLE) ELSE 0.0 END AS dislike_rate,
        CASE WHEN c.views > 0 THEN CAST(c.comment_count AS DOUBLE) / CAST(c.views AS DOUBLE) ELSE 0.0 END AS comment_rate,
        CAST(dayofweek(c.publish_date) AS INTEGER) AS publish_day_of_week,
        strftime(c.publish_date, '%a') AS publish_day_name,
        CAST(hour(c.published_at) AS INTEGER) AS publish_hour,
        CASE WHEN hour(c.published_at) BETWEEN 6 AND 11 THEN 'Morning'
             WHEN hour(c.published_at) BETWEEN 12 AND 17 THEN 'Afternoon'
             WHEN hour(c.published_at) BETWEEN 18 AND 23 THEN 'Evening'
             ELSE 'Night' END AS publish_time_of_day,
        CASE WHEN c.views >= 10000000 THEN 'Viral (10M+)'
             WHEN c.views >= 5000000 THEN 'Very High (5M-10M)'
             WHEN c.views >= 1000000 THEN 'High (1M-5M)'
             WHEN c.views >= 100000 THEN 'Medium (100K-1M)'
             ELSE 'Low (<100K)' END AS view_category,
        CASE WHEN c.like_ratio >= 0.95 THEN 'Excellent'
             WHEN c.like_ratio >= 0.85 THEN 'Good'
             WHEN c.like_ratio >= 0.70 THEN 'Average'
             ELSE 'Poor' END AS sentiment_category
    FROM clean_all c
    LEFT JOIN own_names o ON o.country_code = c.country_code AND o.category_id = c.category_id
    LEFT JOIN fallback_names f ON f.category_id = c.category_id
),
enriched_all AS (
    SELECT _delivery, video_id, country_code, category_id, category_name_resolved AS category_name,
           trending_date, published_at, publish_date, title, channel_title, description, tags,
           thumbnail_link, title_length, description_length, tag_count, days_to_trend, views,
           likes, dislikes, comment_count, engagement_rate, like_ratio, comments_disabled,
           ratings_disabled, like_rate, dislike_rate, comment_rate, publish_day_of_week,
           publish_day_name, publish_hour, publish_time_of_day, view_category,
           sentiment_category, load_timestamp
    FROM labelled
),
enriched AS (SELECT * EXCLUDE (_delivery) FROM enriched_all WHERE _delivery = 'raw_videos'),
keyed_all AS (
    SELECT
        md5(concat_ws('-',
            coalesce(CAST(video_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(country_code AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(trending_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trending_video_key,
        video_id, country_code, category_id, trending_date, channel_title, category_name,
        title, publish_date, published_at, days_to_trend, publish_day_of_week,
        publish_day_name, publish_hour, publish_time_of_day, views, likes, dislikes,
        comment_count, engagement_rate, like_ratio, like_rate, dislike_rate, comment_rate,
        title_length, description_length, tag_count, comments_disabled, ratings_disabled,
        view_category, sentiment_category, _delivery, load_timestamp,
        row_number() OVER (
            PARTITION BY _delivery, video_id, country_code, trending_date
            ORDER BY load_timestamp DESC NULLS LAST, views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, comment_count DESC NULLS LAST, engagement_rate ASC NULLS LAST, like_ratio ASC NULLS LAST, title ASC NULLS LAST, title_length ASC NULLS LAST, channel_title ASC NULLS LAST, category_id ASC NULLS LAST, category_name ASC NULLS LAST, published_at ASC NULLS LAST, description_length ASC NULLS LAST, tag_count ASC NULLS LAST, comments_disabled ASC NULLS LAST, ratings_disabled ASC NULLS LAST) AS rn
    FROM enriched_all
),
delivery_fact AS (SELECT * EXCLUDE (rn) FROM keyed_all WHERE rn = 1),
fact AS (
    SELECT * EXCLUDE (_delivery, load_timestamp), TIMESTAMP '2021-07-01 00:00:00' AS updated_at
    FROM delivery_fact WHERE _delivery = 'raw_videos'
)
