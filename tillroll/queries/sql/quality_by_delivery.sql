SELECT
    data_ingestao,
    count(*) AS line_count,
    count(*) - count(customerid) AS missing_customer,
    count(*) - count(description) AS missing_description,
    count(*) - count(line_time) AS missing_time,
    count(*) FILTER (quantity <= 0 OR unitprice <= 0) AS not_positive,
    count(*) - count(DISTINCT (
        invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
    )) AS duplicates,
    count(*) FILTER (data_ingestao::DATE - line_time::DATE > 1) AS late_lines,
    max(data_ingestao::DATE - line_time::DATE)::INTEGER AS max_lag_days
FROM timed
GROUP BY data_ingestao
