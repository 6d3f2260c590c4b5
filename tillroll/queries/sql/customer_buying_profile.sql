WITH used AS (SELECT * FROM customer_sales WHERE invoiceno IS NOT NULL),
medians AS (
    SELECT customerid, median(order_value) AS median_order_value
    FROM (SELECT customerid, sum(amount)::DOUBLE AS order_value FROM used GROUP BY customerid, invoiceno)
    GROUP BY customerid
),
rhythm AS (
    SELECT customerid, count(*) AS buying_days, max(gap)::INTEGER AS max_gap_days
    FROM (
        SELECT customerid, day - lag(day) OVER (PARTITION BY customerid ORDER BY day) AS gap
        FROM (SELECT DISTINCT customerid, line_time::DATE AS day FROM used)
    )
    GROUP BY customerid
)
SELECT customerid, count(DISTINCT invoiceno) AS order_count, sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue, median_order_value, buying_days, max_gap_days,
    sum(if(quantity >= 500, amount, 0))::DOUBLE / revenue AS bulk_share
FROM used JOIN medians USING (customerid) JOIN rhythm USING (customerid)
GROUP BY customerid, median_order_value, buying_days, max_gap_days
