SELECT
    customerid,
    recency,
    frequency,
    spend::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT customerid, date_diff('minute', max(line_time), max(max(line_time)) OVER ()) // 1440 AS recency,
        count(DISTINCT invoiceno) AS frequency, sum(amount) AS spend
    FROM customer_sales
    GROUP BY customerid
)
