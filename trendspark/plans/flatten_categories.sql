-- with base
SELECT * FROM flat
