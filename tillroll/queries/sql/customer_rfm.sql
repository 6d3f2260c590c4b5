SELECT
    customer_key AS customerid,
    date_diff('minute', max(line_time), (SELECT max(line_time) FROM sales)) // 1440 AS recency,
    count(DISTINCT invoiceno) AS frequency,
    sum(amount)::DOUBLE AS monetary
FROM sales
GROUP BY customer_key
