SELECT
    f.camada,
    min(f.data_execucao) AS failed_at,
    s.data_execucao AS recovered_at,
    count(*) AS failures,
    date_sub('minute', failed_at, recovered_at) AS minutes_down
FROM (FROM run_log WHERE status = 'falha' AND camada IS NOT NULL) f
ASOF LEFT JOIN (FROM run_log WHERE status = 'sucesso') s ON f.camada = s.camada AND f.data_execucao < s.data_execucao
GROUP BY f.camada, s.data_execucao
