SELECT 'customerid' AS checked_column,
    count(invoiceno) FILTER (gaps > 0 AND filled > 0) AS mixed_groups,
    count(invoiceno) FILTER (gaps > 0) AS groups_with_null,
    count(invoiceno) FILTER (filled > 0) AS groups_with_value,
    coalesce(sum(gaps), 0)::BIGINT AS null_rows
FROM (SELECT invoiceno, count(customerid) AS filled, count(*) - filled AS gaps FROM invoice_lines GROUP BY invoiceno)
UNION ALL
SELECT 'description',
    count(stockcode) FILTER (gaps > 0 AND filled > 0),
    count(stockcode) FILTER (gaps > 0),
    count(stockcode) FILTER (filled > 0),
    coalesce(sum(gaps), 0)::BIGINT
FROM (SELECT stockcode, count(description) AS filled, count(*) - filled AS gaps FROM invoice_lines GROUP BY stockcode)
