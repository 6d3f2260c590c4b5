SELECT invoiceno, stockcode, customer_key AS customerid, dateid, quantity, unitprice, amount::DOUBLE AS total_value,
    countryid
FROM facts
WHERE route = 'Cancellation'
