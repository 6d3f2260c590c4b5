WITH entries AS (
    SELECT nullif(f[2], '') AS camada, nullif(f[3], '') AS status, try_cast(f[4] AS DOUBLE) AS seconds
    FROM (SELECT string_split(raw_line, ',') AS f FROM run_log_csv)
    WHERE len(f) = 5 AND regexp_full_match(f[4], '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
)
SELECT 'success_rate' AS measure, 'all' AS label, count(*) AS n,
    100 * count(*) FILTER (status = 'sucesso') / nullif(count(*), 0) AS value
FROM entries
UNION ALL SELECT 'mean_seconds', camada, count(*), avg(seconds) FROM entries WHERE camada IS NOT NULL GROUP BY camada
UNION ALL SELECT 'status_count', status, count(*), NULL FROM entries WHERE status IS NOT NULL GROUP BY status
