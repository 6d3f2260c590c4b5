WITH sold AS (
    SELECT stockcode, date_trunc('month', line_time)::DATE AS month_start, sum(quantity) AS units, sum(amount) AS value
    FROM sales
    WHERE stockcode IS NOT NULL AND line_time IS NOT NULL
    GROUP BY 1, 2
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM sold)
SELECT
    month_start,
    coalesce(sum(e.value), 0)::DOUBLE AS previous_revenue,
    coalesce(sum((s.units - e.units) * (e.value::DOUBLE / e.units)), 0) AS volume_effect,
    coalesce(sum((s.value::DOUBLE / s.units - e.value::DOUBLE / e.units) * s.units), 0) AS price_effect,
    coalesce(sum(s.value) FILTER (e.value IS NULL), 0)::DOUBLE AS gained_products,
    coalesce(-sum(e.value) FILTER (s.value IS NULL), 0)::DOUBLE AS lost_products,
    coalesce(sum(s.value), 0)::DOUBLE AS revenue
FROM sold s FULL JOIN earlier e USING (stockcode, month_start)
GROUP BY month_start
HAVING month_start <= (SELECT max(month_start) FROM sold)
