-- with base
SELECT * FROM clean
