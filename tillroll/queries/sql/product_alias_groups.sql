WITH RECURSIVE named AS (
    SELECT DISTINCT stockcode, description
    FROM invoice_lines
    WHERE stockcode IS NOT NULL AND unitprice > 0
        AND regexp_matches(description, '[A-Z]') AND NOT regexp_matches(description, '[a-z]')
),
reach (stockcode, other) AS (
    SELECT stockcode, stockcode FROM named
    UNION
    SELECT reach.stockcode, b.stockcode
    FROM reach JOIN named a ON a.stockcode = reach.other JOIN named b ON a.description = b.description
)
SELECT stockcode, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY stockcode
