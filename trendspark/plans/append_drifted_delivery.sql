-- with base
, after_batch AS (
    SELECT * FROM fact
    UNION ALL
    SELECT * EXCLUDE (_delivery, load_timestamp), TIMESTAMP '2021-07-08 00:00:00' AS updated_at
    FROM delivery_fact
    WHERE _delivery = 'raw_videos_batch' AND trending_date > (SELECT max(trending_date) FROM fact)
)
SELECT * FROM after_batch
UNION ALL
SELECT * EXCLUDE (_delivery, load_timestamp), TIMESTAMP '2021-07-09 00:00:00' AS updated_at
FROM delivery_fact
WHERE _delivery = 'raw_videos_wide' AND trending_date > (SELECT max(trending_date) FROM after_batch)
