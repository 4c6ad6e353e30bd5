-- with base
, markets AS (SELECT DISTINCT country_code FROM raw_categories WHERE country_code IS NOT NULL)
SELECT m.country_code, f.category_id,
       CASE WHEN o.category_id IS NOT NULL THEN o.category_name ELSE f.fallback_name END AS category_name,
       CASE WHEN o.category_id IS NOT NULL THEN 'own' ELSE 'fallback' END AS source
FROM markets m
CROSS JOIN fallback_names f
LEFT JOIN own_names o ON o.country_code = m.country_code AND o.category_id = f.category_id
