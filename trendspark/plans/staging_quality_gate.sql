-- with base
, counts AS (
    SELECT 'raw_videos' AS table_name, 'video_id' AS column_name, count(*) FILTER (WHERE video_id IS NULL) AS failures FROM raw_videos
    UNION ALL SELECT 'raw_videos', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM raw_videos
    UNION ALL SELECT 'raw_categories', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM raw_categories
    UNION ALL SELECT 'clean_videos', 'video_id', count(*) FILTER (WHERE video_id IS NULL) FROM clean
    UNION ALL SELECT 'clean_videos', 'trending_date', count(*) FILTER (WHERE trending_date IS NULL) FROM clean
    UNION ALL SELECT 'clean_videos', 'views', count(*) FILTER (WHERE views IS NULL) FROM clean
    UNION ALL SELECT 'flatten_categories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM flat
    UNION ALL SELECT 'flatten_categories', 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM flat
)
SELECT table_name, column_name, 'not_null' AS check_type, 'error' AS severity, failures,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status,
       max(failures > 0) OVER () AS blocked
FROM counts
