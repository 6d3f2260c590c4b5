WITH moves AS (
    SELECT *, country IS DISTINCT FROM lag(country) OVER (PARTITION BY customerid ORDER BY line_time, line_id) AS moved
    FROM timed
    WHERE customerid IS NOT NULL AND country IS NOT NULL AND line_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customerid ORDER BY line_time, line_id) AS version_no
    FROM moves
)
SELECT customerid, version_no, country, min(line_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY customerid ORDER BY version_no) AS valid_to, count(*) AS line_count
FROM numbered
GROUP BY customerid, version_no, country
