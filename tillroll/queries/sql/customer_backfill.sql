SELECT
    line_id,
    invoiceno,
    coalesce(buyers, 0) AS candidates,
    if(buyers = 1, buyer, NULL) AS recovered_customerid,
    CASE candidates WHEN 0 THEN 'anonymous' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome
FROM invoice_lines
LEFT JOIN (
    SELECT invoiceno, count(DISTINCT customerid) AS buyers, max(customerid) AS buyer FROM invoice_lines GROUP BY 1
) USING (invoiceno)
WHERE customerid IS NULL
