-- with base
, bound AS (SELECT max(trending_date) AS latest FROM fact),
skipped AS (
    SELECT video_id, country_code, trending_date, min(load_timestamp) AS first_load
    FROM clean_all WHERE _delivery = 'raw_videos_batch' AND trending_date <= (SELECT latest FROM bound)
    GROUP BY video_id, country_code, trending_date
)
SELECT s.video_id, s.country_code, s.trending_date,
       CASE WHEN EXISTS (SELECT 1 FROM fact f WHERE f.video_id = s.video_id
                         AND f.country_code IS NOT DISTINCT FROM s.country_code
                         AND f.trending_date = s.trending_date) THEN 'restated' ELSE 'late' END AS kind,
       s.first_load,
       CAST(date_diff('day', s.trending_date, CAST(s.first_load AS DATE)) AS INTEGER) AS days_late
FROM skipped s
