SELECT
    r.line_id,
    r.customerid,
    r.stockcode,
    r.quantity,
    s.line_id AS sale_line_id,
    s.quantity AS sale_quantity,
    date_diff('minute', s.line_time, r.line_time) AS minutes_between,
    if(s.line_id IS NULL, NULL, (s.quantity + r.quantity = 0 AND s.unitprice = r.unitprice) IS TRUE) AS full_reversal
FROM returned r
LEFT JOIN sales s ON s.customerid = r.customerid AND s.stockcode = r.stockcode AND s.line_time <= r.line_time
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.line_time DESC, s.line_id DESC) = 1
