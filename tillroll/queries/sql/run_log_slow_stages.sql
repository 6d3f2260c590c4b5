SELECT
    data_execucao,
    camada,
    tempo_segundos,
    count(*) OVER baseline AS baseline_runs,
    avg(tempo_segundos) OVER baseline AS baseline_seconds,
    (tempo_segundos > 3 * baseline_seconds) IS TRUE AS is_slow
FROM run_log
WHERE status = 'sucesso' AND camada IS NOT NULL AND isfinite(tempo_segundos)
WINDOW baseline AS (
    PARTITION BY camada ORDER BY data_execucao
    RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
