SELECT line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
    data_ingestao, fonte_arquivos
FROM silver
