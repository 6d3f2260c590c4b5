SELECT
    invoiceno,
    CASE invoiceno[1] WHEN 'C' THEN 'Cancellation' WHEN 'A' THEN 'Adjustment' ELSE 'Order' END AS kind,
    min(line_time) AS invoice_time,
    arg_min(customerid, line_id) AS customerid,
    arg_min(country, line_id) AS country,
    count(*) AS line_count,
    count(DISTINCT stockcode) FILTER (NOT is_fee) AS products,
    coalesce(sum(quantity) FILTER (NOT is_fee), 0)::BIGINT AS units,
    coalesce(sum(amount) FILTER (NOT is_fee), 0)::DOUBLE AS goods_value,
    coalesce(sum(amount) FILTER (is_fee), 0)::DOUBLE AS fee_value
FROM (SELECT *, (stockcode IN ('C2', 'DOT', 'POST', 'AMAZONFEE')) IS TRUE AS is_fee FROM timed)
WHERE invoiceno IS NOT NULL
GROUP BY invoiceno
