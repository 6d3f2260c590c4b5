SELECT invoiceno, stockcode, customerid, countryid, dateid, quantity::INTEGER AS quantity,
    round(unitprice, 2)::DECIMAL(10, 2) AS unitprice, round(total_value, 2)::DECIMAL(12, 2) AS total_value,
    transactiontype
FROM prior_fact f
WHERE length(invoiceno) <= 50 AND length(stockcode) <= 50 AND coalesce(length(customerid), 0) <= 50
    AND length(transactiontype) <= 20 AND dateid IS NOT NULL AND f.quantity BETWEEN -2147483648 AND 2147483647
    AND abs(round(f.unitprice, 2)) < 100000000 AND abs(round(f.total_value, 2)) < 10000000000
