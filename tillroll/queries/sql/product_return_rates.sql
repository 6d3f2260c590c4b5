SELECT
    stockcode,
    sum(greatest(quantity, 0))::BIGINT AS sold_units,
    sum(greatest(-quantity, 0))::BIGINT AS returned_units,
    sum(greatest(amount, 0))::DOUBLE AS sold_value,
    sum(greatest(-amount, 0))::DOUBLE AS returned_value,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM (FROM sales UNION ALL FROM returned)
WHERE unitprice > 0 AND stockcode NOT IN ('C2', 'DOT', 'POST', 'AMAZONFEE')
GROUP BY stockcode
