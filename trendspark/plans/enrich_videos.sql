-- with base
SELECT * FROM enriched
