WITH months AS (
    SELECT
        date_trunc('month', line_time)::DATE AS month_start,
        coalesce(sum(amount) FILTER (route = 'Sale'), 0)::DOUBLE AS gross_sales,
        coalesce(sum(if(route = 'Fee', -amount, amount)), 0)::DOUBLE AS net_sales,
        count(DISTINCT invoiceno) FILTER (route = 'Sale') AS order_count,
        count(DISTINCT customerid) FILTER (route = 'Sale') AS customer_count,
        coalesce(sum(quantity) FILTER (route = 'Sale'), 0)::BIGINT AS units
    FROM facts
    WHERE line_time IS NOT NULL
    GROUP BY 1
)
SELECT m.*, m.gross_sales / nullif(previous.gross_sales, 0) AS growth_ratio
FROM months m LEFT JOIN months previous ON previous.month_start + INTERVAL 1 MONTH = m.month_start
