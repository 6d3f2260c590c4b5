WITH cells AS (
    SELECT 'country' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_country)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'date', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_date)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_product)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_fact)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
rules AS (
    SELECT table_name, unnest(column_names) AS column_name, rule, bound
    FROM (VALUES
        ('country', ['countryid', 'country'], 'unique', NULL),
        ('date', ['dateid', 'invoicedate'], 'unique', NULL),
        ('customer', ['customerid'], 'unique', NULL),
        ('product', ['stockcode'], 'unique', NULL),
        ('country', ['countryid', 'country'], 'not_null', NULL),
        ('date', ['dateid', 'invoicedate', 'year', 'month', 'day', 'hour', 'weekday'], 'not_null', NULL),
        ('customer', ['customerid'], 'not_null', NULL),
        ('product', ['stockcode'], 'not_null', NULL),
        ('fact', ['invoiceno', 'stockcode', 'dateid', 'quantity', 'unitprice', 'total_value', 'transactiontype'],
            'not_null', NULL),
        ('country', ['country'], 'length', 100),
        ('date', ['weekday'], 'length', 20),
        ('customer', ['customerid'], 'length', 50),
        ('product', ['stockcode'], 'length', 50),
        ('product', ['productdescription'], 'length', 500),
        ('fact', ['invoiceno', 'stockcode', 'customerid'], 'length', 50),
        ('fact', ['transactiontype'], 'length', 20),
        ('fact', ['quantity'], 'range', 2147483648),
        ('fact', ['unitprice'], 'range', 100000000),
        ('fact', ['total_value'], 'range', 10000000000)
    ) declared (table_name, column_names, rule, bound)
)
SELECT table_name, column_name, rule,
    CASE rule
        WHEN 'unique' THEN count(cell) - count(DISTINCT cell)
        WHEN 'not_null' THEN count(cells.table_name) - count(cell)
        WHEN 'length' THEN count(*) FILTER (length(cell) > bound)
        ELSE count(*) FILTER (abs(round(try_cast(cell AS DECIMAL(30, 4)), 2)) >= bound AND cell <> '-2147483648')
    END AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
