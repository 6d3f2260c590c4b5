SELECT line_time::DATE AS data, count(DISTINCT invoiceno) AS total_vendas,
    round(sum(amount), 2)::DOUBLE AS receita_total
FROM timed
GROUP BY 1
ORDER BY 1 NULLS FIRST
