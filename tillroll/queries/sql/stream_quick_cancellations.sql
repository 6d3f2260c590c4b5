SELECT s.line_id AS sale_line_id, r.line_id AS cancel_line_id, customerid, stockcode, s.quantity AS sale_quantity,
    r.quantity AS cancel_quantity, date_diff('minute', s.line_time, r.line_time) AS minutes_between
FROM sales s JOIN returned r USING (customerid, stockcode)
WHERE minutes_between BETWEEN 0 AND 1440
