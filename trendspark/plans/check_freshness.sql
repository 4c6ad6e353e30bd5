-- with base
SELECT max(trending_date) AS latest_date, DATE '2021-07-08' AS today,
       CAST(date_diff('day', max(trending_date), DATE '2021-07-08') AS INTEGER) AS days_since_last_load
FROM fact
HAVING date_diff('day', max(trending_date), DATE '2021-07-08') > 7
