SELECT
    weekday,
    hour,
    count(DISTINCT invoiceno) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    revenue / (SELECT sum(amount)::DOUBLE FROM sales WHERE line_time IS NOT NULL) AS revenue_share
FROM (
    SELECT dayname(t) AS weekday, hour(t)::INTEGER AS hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) any_week (t)
)
LEFT JOIN sales ON dayname(line_time) = weekday AND hour(line_time) = hour
GROUP BY weekday, hour
