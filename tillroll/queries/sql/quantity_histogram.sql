WITH kept AS (
    SELECT quantity, min(quantity) OVER () AS a, max(quantity) OVER () AS b
    FROM invoice_lines
    WHERE quantity > 0 AND quantity <= (SELECT round(quantile_cont(quantity, 0.95), 4) FROM invoice_lines)
),
counted AS (
    SELECT if(a = b, 25, least((quantity - a)::HUGEINT * 50 // nullif(b - a, 0), 49)) AS bin, count(*) AS n
    FROM kept
    GROUP BY 1
),
bins AS (
    SELECT unnest(range(50)) AS bin, if(a = b, a - 0.5, a)::DOUBLE AS start, if(a = b, 1, b - a) / 50 AS width
    FROM (SELECT DISTINCT a, b FROM kept)
)
SELECT bin::INTEGER AS bin, start + bin * width AS lo, start + (bin + 1) * width AS hi, coalesce(n, 0) AS n
FROM bins LEFT JOIN counted USING (bin)
