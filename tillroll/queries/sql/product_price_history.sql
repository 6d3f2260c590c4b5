WITH usual AS (
    SELECT stockcode, date_trunc('month', line_time)::DATE AS month_start, unitprice
    FROM sales
    WHERE stockcode IS NOT NULL AND line_time IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stockcode, month_start ORDER BY count(*) DESC, unitprice) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY month_start)
        - row_number() OVER (PARTITION BY stockcode, unitprice ORDER BY month_start) AS run
    FROM usual
)
SELECT stockcode, min(month_start) AS valid_from,
    lead(valid_from) OVER (PARTITION BY stockcode ORDER BY valid_from) AS valid_to, unitprice,
    count(*) AS selling_months
FROM runs
GROUP BY stockcode, unitprice, run
