-- with base
, counts AS (SELECT trending_date, count(*) AS record_count FROM fact GROUP BY trending_date),
scored AS (
    SELECT trending_date, record_count,
           avg(record_count) OVER w AS moving_avg_count,
           stddev_samp(record_count) OVER w AS sd,
           count(*) OVER w AS n
    FROM counts
    WINDOW w AS (ORDER BY trending_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT trending_date, record_count, moving_avg_count, abs(record_count - moving_avg_count) / sd AS z_score
FROM scored WHERE n = 7 AND sd > 0 AND abs(record_count - moving_avg_count) / sd > 3
