-- with base
, counts AS (SELECT trending_date, count(*) AS record_count FROM fact GROUP BY trending_date),
changes AS (
    SELECT trending_date AS metric_date, record_count,
           lag(record_count) OVER (ORDER BY trending_date) AS previous_count
    FROM counts
)
SELECT metric_date, record_count, previous_count,
       abs(record_count - previous_count) / CAST(previous_count AS DOUBLE) AS pct_change
FROM changes
WHERE previous_count > 0 AND abs(record_count - previous_count) / CAST(previous_count AS DOUBLE) > 0.5
