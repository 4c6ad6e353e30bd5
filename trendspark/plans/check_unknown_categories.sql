-- with base
SELECT country_code, category_id, count(*) AS rows
FROM fact WHERE category_name IS NULL GROUP BY country_code, category_id
