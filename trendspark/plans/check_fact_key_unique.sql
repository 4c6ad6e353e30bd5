-- with base
, keyed AS (
    SELECT md5(concat_ws('-', coalesce(video_id, '_dbt_utils_surrogate_key_null_'),
                              coalesce(country_code, '_dbt_utils_surrogate_key_null_'),
                              coalesce(CAST(trending_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trending_video_key,
           video_id, country_code, trending_date
    FROM enriched
)
SELECT trending_video_key, any_value(video_id) AS video_id, any_value(country_code) AS country_code,
       any_value(trending_date) AS trending_date, count(*) AS n_rows
FROM keyed GROUP BY trending_video_key HAVING count(*) > 1
