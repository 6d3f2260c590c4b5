SELECT stockcode, sum(quantity)::BIGINT AS approx_units, (sum(sum(quantity)) OVER ())::BIGINT AS total_units
FROM sales
WHERE stockcode IS NOT NULL
GROUP BY stockcode
QUALIFY sum(quantity) * 500 >= total_units
