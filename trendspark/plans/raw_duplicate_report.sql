WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM raw_videos WHERE video_id IS NOT NULL GROUP BY ALL
)
SELECT video_id, country_code, trending_date, sum(copies) AS rows,
       count(DISTINCT load_timestamp) AS loads, sum(copies) - count(*) AS exact_repeats
FROM distinct_rows
GROUP BY video_id, country_code, trending_date
HAVING sum(copies) > 1
