SELECT
    CASE grouping(country, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total' END
        AS grain,
    country,
    year,
    month,
    count(*) AS fact_rows,
    coalesce(sum(total_value) FILTER (transactiontype = 'Sale'), 0)::DOUBLE AS gross_sales,
    coalesce(sum(total_value) FILTER (transactiontype = 'Fee'), 0)::DOUBLE AS fees,
    coalesce(sum(total_value) FILTER (transactiontype = 'Cancellation'), 0)::DOUBLE AS cancellations,
    coalesce(sum(
        CASE WHEN transactiontype IN ('Sale', 'Cancellation') THEN total_value
            WHEN transactiontype = 'Fee' THEN -total_value END
    ), 0)::DOUBLE AS net_sales
FROM prior_fact
LEFT JOIN (SELECT DISTINCT * FROM prior_country) USING (countryid)
LEFT JOIN (SELECT DISTINCT * FROM prior_date) USING (dateid)
GROUP BY ROLLUP (country, year, month)
HAVING count(*) > 0
