SELECT line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
    missing_descriptions
FROM invoice_lines
JOIN (
    SELECT stockcode, count(*) - count(description) AS missing_descriptions
    FROM invoice_lines
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
    HAVING missing_descriptions > 0 AND count(description) > 0
    ORDER BY missing_descriptions DESC, stockcode
    LIMIT 1
) USING (stockcode)
