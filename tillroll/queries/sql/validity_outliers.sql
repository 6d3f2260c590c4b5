-- Values are scaled to whole numbers, so that the fences are exact.
WITH scaled AS (
    SELECT unnest(['quantity', 'unitprice']) AS column_name, NULL::DOUBLE AS x
    UNION ALL SELECT 'quantity', quantity::DOUBLE * 10000 FROM invoice_lines
    UNION ALL SELECT 'unitprice', round(unitprice::DOUBLE * 10000) FROM invoice_lines
),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) FILTER (x > 0) AS a, quantile_cont(x, 0.75) FILTER (x > 0) AS b,
        a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS high
    FROM scaled
    GROUP BY column_name
)
SELECT column_name, a / 10000 AS q1, b / 10000 AS q3, low / 10000 AS lower_fence, high / 10000 AS upper_fence,
    count(*) FILTER (x < low OR x > high) AS outliers
FROM scaled JOIN fences USING (column_name)
GROUP BY ALL
