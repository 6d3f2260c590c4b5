SELECT description AS produto, sum(quantity)::BIGINT AS quantidade_total_vendida,
    round(sum(amount), 2)::DOUBLE AS receita_total
FROM silver
WHERE description IS NOT NULL
GROUP BY description
ORDER BY receita_total DESC NULLS LAST, produto
LIMIT 10
