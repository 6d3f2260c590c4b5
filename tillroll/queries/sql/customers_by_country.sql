-- The mean is rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT country AS pais, count(DISTINCT customerid) AS total_clientes,
    sign(sum(amount)) * (((abs(sum(amount)) * 10000)::HUGEINT + 50 * count(amount)) // (100 * count(amount))) / 100
        AS ticket_medio
FROM timed
WHERE customerid IS NOT NULL
GROUP BY country
ORDER BY total_clientes DESC
