WITH quartiles AS (
    SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM timed WHERE quantity > 0
),
dimensions AS (
    SELECT
        count(*) AS n,
        (SELECT 100 * sum(filled) / nullif(sum(n), 0) FROM silver_cells) AS completude,
        100 * avg((line_id = first_line_id)::INTEGER) AS unicidade,
        100 * greatest(0, count(*) - count(*) FILTER (quantity <= 0) - count(*) FILTER (unitprice <= 0))
            / nullif(count(*), 0) AS consistencia,
        100 - 100 * count(*) FILTER (quantity NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
            / nullif(count(*), 0) AS validade
    FROM silver_copies, quartiles
)
SELECT
    *,
    0.35 * completude + 0.25 * unicidade + 0.20 * consistencia + 0.20 * validade AS score,
    CASE WHEN score >= 90 THEN 'EXCELENTE' WHEN score >= 80 THEN 'BOM' WHEN score >= 70 THEN 'REGULAR'
        WHEN score >= 0 THEN 'NECESSITA MELHORIAS' END AS grade
FROM dimensions
