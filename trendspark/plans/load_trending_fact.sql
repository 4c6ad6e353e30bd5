-- with base
SELECT * FROM fact
