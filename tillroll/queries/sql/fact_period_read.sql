SELECT invoiceno, stockcode, customer_key AS customerid, dateid, quantity, unitprice, amount::DOUBLE AS total_value,
    countryid, route AS transactiontype, line_time AS invoicedate
FROM facts
WHERE line_time IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY date_trunc('month', line_time) DESC) = 2
