SELECT dateid, line_time AS invoicedate, year(line_time)::INTEGER AS year, month(line_time)::INTEGER AS month,
    day(line_time)::INTEGER AS day, dayname(line_time) AS weekday, hour(line_time)::INTEGER AS hour
FROM dates
