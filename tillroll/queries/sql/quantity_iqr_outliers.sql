SELECT line_id, invoiceno, stockcode, customerid, quantity, q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(quantity, 0.25) OVER () AS q1, quantile_cont(quantity, 0.75) OVER () AS q3
    FROM invoice_lines
)
WHERE quantity < lower_fence OR quantity > upper_fence
