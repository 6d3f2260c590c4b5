SELECT
    line_time::DATE AS data,
    count(DISTINCT invoiceno) AS total_vendas,
    round(sum(amount), 2)::DOUBLE AS receita_total,
    round(sum(amount) FILTER (NOT recent), 2)::DOUBLE AS receita_anterior,
    CASE WHEN bool_and(recent) THEN 'new' WHEN bool_or(recent) THEN 'restated' ELSE 'untouched' END AS status
FROM (SELECT *, data_ingestao + INTERVAL 168 HOUR > max(data_ingestao) OVER () AS recent FROM timed)
WHERE line_time IS NOT NULL
GROUP BY 1
