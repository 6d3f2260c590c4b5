SELECT count(*) AS n, count(*) FILTER (line_id > first_line_id) AS duplicates,
    100 * (n - duplicates) / nullif(n, 0) AS pct
FROM silver_copies
