WITH aged AS (
    SELECT *, date_trunc('month', min(line_time) OVER (PARTITION BY customerid))::DATE AS cohort_month,
        date_diff('month', cohort_month, line_time) AS months_since
    FROM customer_sales
),
grid AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(line_time) FROM aged)))) AS months_since
    FROM aged
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, count(DISTINCT customerid) AS active_customers,
    coalesce(sum(amount), 0)::DOUBLE AS revenue, active_customers / cohort_size AS retention
FROM grid LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY 1, 2, 3
