WITH calendar AS (
    SELECT sale_day, coalesce(sum(amount), 0) AS takings, row_number() OVER (ORDER BY sale_day) AS day_no
    FROM (
        SELECT unnest(generate_series(min(line_time)::DATE, max(line_time)::DATE, INTERVAL 1 DAY))::DATE AS sale_day
        FROM sales
    )
    LEFT JOIN sales ON line_time::DATE = sale_day
    GROUP BY sale_day
),
sums AS (
    SELECT
        *,
        if(day_no > 6, sum(takings) OVER (ORDER BY sale_day ROWS 6 PRECEDING), NULL) AS week,
        if(day_no > 28, sum(takings) OVER (ORDER BY sale_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL) AS weeks
    FROM calendar
)
SELECT sale_day, takings::DOUBLE AS revenue, week::DOUBLE / 7 AS mean_7, weeks::DOUBLE / 28 AS prior_mean_28,
    (takings * 14 > weeks) IS TRUE AS is_peak
FROM sums
