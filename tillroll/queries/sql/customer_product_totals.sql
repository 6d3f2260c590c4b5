SELECT
    customer_key AS customerid,
    stockcode,
    sum(quantity)::BIGINT AS unitssold,
    count(DISTINCT invoiceno) AS transactions,
    row_number() OVER (PARTITION BY customer_key ORDER BY unitssold DESC, stockcode) = 1 AS top_by_units,
    row_number() OVER (PARTITION BY customer_key ORDER BY transactions DESC, stockcode) = 1 AS top_by_invoices
FROM sales
WHERE stockcode IS NOT NULL
GROUP BY customer_key, stockcode
