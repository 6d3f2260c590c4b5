SELECT DISTINCT *, false AS is_new FROM prior_date
UNION ALL
SELECT (SELECT coalesce(max(dateid), 0) FROM prior_date) + row_number() OVER (ORDER BY dates.dateid), line_time,
    year(line_time)::INTEGER, month(line_time)::INTEGER, day(line_time)::INTEGER, dayname(line_time),
    hour(line_time)::INTEGER, true
FROM dates ANTI JOIN prior_date ON line_time = invoicedate
WHERE line_time IS NOT NULL
