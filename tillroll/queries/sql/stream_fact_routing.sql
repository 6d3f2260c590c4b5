SELECT line_id, invoiceno, stockcode, customer_key AS customerid,
    (SELECT min(p.countryid) FROM prior_country p WHERE p.country = facts.country) AS countryid,
    amount::DOUBLE AS total_value, route AS transactiontype
FROM facts
