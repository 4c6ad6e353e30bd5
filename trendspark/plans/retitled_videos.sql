-- with base
SELECT video_id, count(DISTINCT title) AS titles,
       arg_min(title, (trending_date, load_timestamp, title)) AS first_title,
       arg_max(title, (trending_date, load_timestamp, title)) AS last_title
FROM clean WHERE title IS NOT NULL
GROUP BY video_id HAVING count(DISTINCT title) > 1
