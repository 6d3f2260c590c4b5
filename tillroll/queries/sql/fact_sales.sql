SELECT invoiceno, stockcode, customer_key AS customerid, dateid, quantity, unitprice, amount::DOUBLE AS total_value,
    countryid, line_time AS invoicedate
FROM facts
WHERE route = 'Sale'
