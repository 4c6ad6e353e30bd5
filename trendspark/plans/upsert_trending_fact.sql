-- with base
, batch AS (
    SELECT * EXCLUDE (_delivery, load_timestamp), TIMESTAMP '2021-07-08 00:00:00' AS updated_at
    FROM delivery_fact WHERE _delivery = 'raw_videos_batch'
)
SELECT * FROM fact WHERE trending_video_key NOT IN (SELECT trending_video_key FROM batch)
UNION ALL
SELECT * FROM batch
