WITH RECURSIVE sizes AS (SELECT count(DISTINCT invoiceno) AS n FROM baskets),
items AS (
    SELECT * FROM baskets
    QUALIFY count(*) OVER (PARTITION BY stockcode) >= (SELECT greatest(20, 0.005 * n) FROM sizes)
),
held (invoiceno, stockcodes) AS (
    SELECT invoiceno, [stockcode] FROM items
    UNION ALL
    SELECT invoiceno, list_append(stockcodes, stockcode)
    FROM held JOIN items USING (invoiceno)
    WHERE stockcode > stockcodes[-1] AND len(stockcodes) < 4
    QUALIFY count(*) OVER (PARTITION BY stockcodes, stockcode) >= (SELECT greatest(20, 0.005 * n) FROM sizes)
)
SELECT stockcodes, len(stockcodes)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM sizes) AS support
FROM held
WHERE len(stockcodes) > 1
GROUP BY stockcodes
