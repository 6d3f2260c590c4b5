SELECT line_time::DATE AS data, country, count(*) AS line_count, count(DISTINCT invoiceno) AS total_vendas,
    round(sum(amount), 2)::DOUBLE AS receita_total
FROM timed
WHERE line_time IS NOT NULL
GROUP BY 1, 2
