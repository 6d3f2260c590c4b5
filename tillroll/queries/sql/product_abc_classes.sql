SELECT stockcode, takings::DOUBLE AS revenue, rank_no, through::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN through - takings < 0.8 * whole THEN 'A' WHEN through - takings < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT stockcode, sum(amount) AS takings, row_number() OVER ranking AS rank_no,
        sum(sum(amount)) OVER ranking AS through, sum(sum(amount)) OVER () AS whole
    FROM sales
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
    WINDOW ranking AS (ORDER BY sum(amount) DESC, stockcode)
)
