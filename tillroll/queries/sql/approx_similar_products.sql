WITH buyers AS (
    SELECT stockcode, customerid, count(*) OVER (PARTITION BY stockcode) AS n
    FROM sales
    WHERE stockcode IS NOT NULL AND customerid IS NOT NULL
    GROUP BY stockcode, customerid
    QUALIFY n >= 10
)
SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS shared_buyers,
    shared_buyers / (a.n + b.n - shared_buyers) AS similarity
FROM buyers a JOIN buyers b ON a.customerid = b.customerid AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.n, b.n
HAVING 10 * shared_buyers >= 3 * (a.n + b.n - shared_buyers)
