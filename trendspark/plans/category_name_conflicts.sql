-- with base
, latest AS (
    SELECT *, max(load_timestamp) OVER (PARTITION BY country_code, category_id) AS newest FROM flat
)
SELECT country_code, category_id, load_timestamp,
       list_sort(list(DISTINCT category_name)) AS names,
       list_sort(list(DISTINCT category_name))[1] AS chosen
FROM latest WHERE load_timestamp = newest AND category_name IS NOT NULL
GROUP BY country_code, category_id, load_timestamp
HAVING count(DISTINCT category_name) > 1
