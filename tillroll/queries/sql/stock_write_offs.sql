WITH usual AS (
    SELECT stockcode, date_trunc('month', line_time)::DATE AS priced_in, unitprice
    FROM sales
    WHERE line_time IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stockcode, priced_in ORDER BY count(*) DESC, unitprice) = 1
),
losses AS (
    SELECT stockcode, date_trunc('month', line_time)::DATE AS month_start, count(*) AS line_count,
        -sum(quantity)::BIGINT AS units
    FROM timed
    WHERE route = 'Not positive' AND quantity < 0 AND stockcode IS NOT NULL AND line_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT losses.*, unitprice AS usual_price, (units::DECIMAL(19, 0) * unitprice)::DOUBLE AS lost_value
FROM losses ASOF LEFT JOIN usual ON losses.stockcode = usual.stockcode AND month_start >= priced_in
