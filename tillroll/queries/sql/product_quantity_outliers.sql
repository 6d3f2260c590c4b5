SELECT line_id, invoiceno, stockcode, customerid, quantity, product_sales, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM sales
JOIN (
    SELECT stockcode, count(*) AS product_sales,
        quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
    FROM sales GROUP BY stockcode
) USING (stockcode)
WHERE quantity > upper_fence
