SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT unnest(['quantity', 'unitprice', 'customerid']) AS column_name, NULL::DOUBLE AS x
    UNION ALL SELECT 'quantity', quantity FROM invoice_lines
    UNION ALL SELECT 'unitprice', unitprice FROM invoice_lines
    UNION ALL SELECT 'customerid', customerid FROM invoice_lines
)
GROUP BY column_name
