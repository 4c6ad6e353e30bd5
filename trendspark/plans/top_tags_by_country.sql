-- with base
, pieces AS (
    SELECT country_code, video_id, unnest(string_split(tags, '|')) AS piece FROM clean
), tags AS (
    SELECT country_code, video_id,
           lower(trim(regexp_replace(trim(piece), '^"(.*)"$', '\1'))) AS tag
    FROM pieces
), counted AS (
    SELECT country_code, tag, count(DISTINCT video_id) AS videos
    FROM tags WHERE tag <> '' AND tag <> '[none]' GROUP BY country_code, tag
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country_code ORDER BY videos DESC, tag) AS INTEGER) AS tag_rank
    FROM counted
)
SELECT * FROM ranked WHERE tag_rank <= 20
