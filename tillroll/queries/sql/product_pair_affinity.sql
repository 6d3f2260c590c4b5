WITH counted AS (SELECT *, count(*) OVER (PARTITION BY stockcode) AS n FROM baskets)
SELECT
    a.stockcode AS stockcode_a,
    b.stockcode AS stockcode_b,
    count(*) AS together,
    a.n AS baskets_a,
    b.n AS baskets_b,
    together / a.n AS confidence_ab,
    together / b.n AS confidence_ba,
    together * (SELECT count(DISTINCT invoiceno) FROM baskets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.n, b.n
HAVING together >= 10
