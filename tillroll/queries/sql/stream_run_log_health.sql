SELECT window_start, camada, count(*) AS entries, count(*) FILTER (status = 'sucesso') AS successes,
    100 * successes / entries AS success_pct, avg(tempo_segundos) FILTER (isfinite(tempo_segundos)) AS mean_seconds
FROM (SELECT *, data_execucao::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM run_log)
WHERE camada IS NOT NULL
GROUP BY window_start, camada
