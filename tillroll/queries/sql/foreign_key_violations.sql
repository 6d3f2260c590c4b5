SELECT 'fk_product' AS constraint_name, count(stockcode) AS orphan_rows, count(DISTINCT stockcode) AS orphan_keys
FROM prior_fact ANTI JOIN prior_product USING (stockcode)
UNION ALL
SELECT 'fk_customer', count(customerid), count(DISTINCT customerid)
FROM prior_fact ANTI JOIN prior_customer USING (customerid)
UNION ALL
SELECT 'fk_country', count(countryid), count(DISTINCT countryid)
FROM prior_fact ANTI JOIN prior_country USING (countryid)
UNION ALL
SELECT 'fk_date', count(dateid), count(DISTINCT dateid)
FROM prior_fact ANTI JOIN prior_date USING (dateid)
UNION ALL
SELECT 'fk_country_customer', count(countryid), count(DISTINCT countryid)
FROM prior_customer ANTI JOIN prior_country USING (countryid)
