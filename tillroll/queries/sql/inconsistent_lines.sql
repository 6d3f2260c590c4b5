SELECT
    line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
    (invoiceno LIKE 'C%') IS TRUE AS is_cancellation,
    (invoiceno LIKE 'A%') IS TRUE AS is_adjustment,
    (quantity <= 0) IS TRUE AS bad_quantity,
    (unitprice <= 0) IS TRUE AS bad_price,
    (stockcode IN ('C2', 'DOT', 'POST', 'AMAZONFEE')) IS TRUE AS is_fee
FROM silver
WHERE is_cancellation OR is_adjustment OR bad_quantity OR bad_price OR is_fee
