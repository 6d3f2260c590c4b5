SELECT metrics, coalesce(figure, 0)::DOUBLE AS value
FROM (VALUES
    ('Gross Sales', (SELECT sum(amount) FROM sales)),
    ('Net Sales', (SELECT sum(if(route = 'Fee', -amount, amount)) FROM facts)),
    ('Total Orders', (SELECT count(DISTINCT invoiceno) FROM sales)),
    ('Distinct Customers', (SELECT 1 + count(DISTINCT customer_key) FROM facts WHERE customer_key <> 'Unknown')),
    ('Distinct Products', (SELECT count(DISTINCT stockcode) FROM invoice_lines)),
    ('Product Units Sold', (SELECT sum(quantity)::DECIMAL(30, 0) FROM sales))
) figures (metrics, figure)
