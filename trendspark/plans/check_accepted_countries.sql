-- with base
SELECT DISTINCT
       md5(concat_ws('-', coalesce(CAST(category_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(country_code, '_dbt_utils_surrogate_key_null_'))) AS category_key,
       category_id, category_name, country_code
FROM enriched
WHERE category_name IS NOT NULL AND country_code IS NOT NULL
  AND country_code NOT IN ('CA', 'DE', 'FR', 'GB', 'IN', 'JP', 'KR', 'MX', 'RU', 'US')
