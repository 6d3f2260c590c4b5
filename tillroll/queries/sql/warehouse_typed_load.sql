WITH
loaded_countries AS (SELECT min(countryid) AS id FROM prior_country WHERE length(country) <= 100 GROUP BY country),
loaded_dates AS (
    SELECT min(dateid) AS id FROM prior_date
    WHERE invoicedate IS NOT NULL AND year::BIGINT + month + day + hour IS NOT NULL AND length(weekday) <= 20
    GROUP BY invoicedate
),
loaded_customers AS (
    SELECT DISTINCT customerid FROM prior_customer
    WHERE length(customerid) <= 50 AND (countryid IS NULL OR countryid IN (FROM loaded_countries))
),
loaded_products AS (
    SELECT DISTINCT stockcode FROM prior_product
    WHERE length(stockcode) <= 50 AND coalesce(length(productdescription), 0) <= 500
),
loaded_facts AS (
    SELECT count(*) AS n, sum(round(total_value, 2)) AS total FROM prior_fact
    WHERE length(invoiceno) <= 50 AND length(transactiontype) <= 20 AND quantity BETWEEN -2147483648 AND 2147483647
        AND abs(round(unitprice, 2)) < 100000000 AND abs(round(total_value, 2)) < 10000000000
        AND stockcode IN (FROM loaded_products) AND dateid IN (FROM loaded_dates)
        AND (customerid IS NULL OR customerid IN (FROM loaded_customers))
        AND (countryid IS NULL OR countryid IN (FROM loaded_countries))
),
loads (table_name, offered, fitting, total) AS (
    SELECT 'dim_country', (SELECT count(*) FROM prior_country), count(*), NULL FROM loaded_countries
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM prior_date), count(*), NULL FROM loaded_dates
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM prior_customer), count(*), NULL FROM loaded_customers
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM prior_product), count(*), NULL FROM loaded_products
    UNION ALL SELECT 'fact_all', (SELECT count(*) FROM prior_fact), n, total FROM loaded_facts
)
SELECT
    run_no,
    table_name,
    if(run_no = 2 AND table_name <> 'fact_all', 0, fitting) AS rows_loaded,
    offered - rows_loaded AS rows_refused,
    rows_loaded + if(run_no = 2, fitting, 0) AS rows_after,
    rows_after AS distinct_keys,
    rows_after AS stamped_rows,
    (total * if(run_no = 2, 2, 1))::DOUBLE AS total_vendas
FROM loads, (VALUES (1), (2), (3)) runs (run_no)
