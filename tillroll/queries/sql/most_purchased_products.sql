SELECT customer_key AS customerid, stockcode, sum(quantity)::BIGINT AS unitssold,
    count(DISTINCT invoiceno) AS transactions
FROM sales
WHERE stockcode IS NOT NULL
GROUP BY customer_key, stockcode
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY unitssold DESC, stockcode) = 1
    AND row_number() OVER (PARTITION BY customer_key ORDER BY transactions DESC, stockcode) = 1
