SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, stockcode))::INTEGER AS rank_no,
    stockcode,
    first_description AS description,
    sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue,
    revenue / (sum(sum(amount)) OVER (PARTITION BY country))::DOUBLE AS revenue_share
FROM sales JOIN first_descriptions USING (stockcode)
GROUP BY country, stockcode, first_description
QUALIFY rank_no <= 10
