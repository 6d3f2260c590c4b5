SELECT 'total' AS report, 'all' AS label, count(*) AS n, NULL::DOUBLE AS amount FROM silver
UNION ALL (
    SELECT 'top_products', description, sum(quantity)::BIGINT, round(sum(amount), 2) AS revenue
    FROM silver WHERE description IS NOT NULL
    GROUP BY description ORDER BY revenue DESC NULLS LAST, description LIMIT 10
)
UNION ALL
SELECT 'daily', line_time::DATE::VARCHAR, count(DISTINCT invoiceno), round(sum(amount), 2) FROM silver GROUP BY 2
UNION ALL
SELECT 'countries', country, count(DISTINCT customerid),
    sign(sum(amount)) * (((abs(sum(amount)) * 10000)::HUGEINT + 50 * count(amount)) // (100 * count(amount))) / 100
FROM silver WHERE customerid IS NOT NULL GROUP BY country
