SELECT
    file_name,
    arg_min(text, line_no) = 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
        AS header_ok,
    count(*) FILTER (verdict = 'empty_lines') AS empty_lines,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_number') AS bad_number,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM export_lines
GROUP BY file_name
