SELECT file_name, line_no, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
    'shop/invoice-export' AS fonte_arquivos
FROM export_lines
WHERE verdict = 'accepted'
