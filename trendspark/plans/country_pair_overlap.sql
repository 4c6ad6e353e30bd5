-- with base
, markets AS (SELECT unnest(['CA', 'DE', 'FR', 'GB', 'IN', 'JP', 'KR', 'MX', 'RU', 'US']) AS code),
pairs AS (SELECT a.code AS country_a, b.code AS country_b FROM markets a JOIN markets b ON a.code < b.code),
vc AS (SELECT DISTINCT video_id, country_code FROM fact WHERE country_code IN (SELECT code FROM markets)),
per AS (SELECT country_code, count(*) AS videos FROM vc GROUP BY country_code),
shared AS (
    SELECT x.country_code AS country_a, y.country_code AS country_b, count(*) AS shared_videos
    FROM vc x JOIN vc y ON x.video_id = y.video_id AND x.country_code < y.country_code
    GROUP BY x.country_code, y.country_code
)
SELECT p.country_a, p.country_b, coalesce(a.videos, 0) AS videos_a, coalesce(b.videos, 0) AS videos_b,
       coalesce(s.shared_videos, 0) AS shared_videos,
       CASE WHEN coalesce(s.shared_videos, 0) > 0
            THEN s.shared_videos / CAST(a.videos + b.videos - s.shared_videos AS DOUBLE) ELSE 0.0 END AS jaccard
FROM pairs p
LEFT JOIN per a ON a.country_code = p.country_a
LEFT JOIN per b ON b.country_code = p.country_b
LEFT JOIN shared s ON s.country_a = p.country_a AND s.country_b = p.country_b
