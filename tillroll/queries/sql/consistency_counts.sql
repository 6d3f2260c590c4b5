SELECT
    count(*) FILTER (quantity <= 0) AS bad_quantity,
    count(*) FILTER (unitprice <= 0) AS bad_price,
    count(*) FILTER (invoiceno LIKE 'C%') AS cancellations,
    count(*) FILTER (invoiceno LIKE 'A%') AS adjustments,
    count(*) FILTER (stockcode IN ('C2', 'DOT', 'POST', 'AMAZONFEE')) AS fees
FROM invoice_lines
