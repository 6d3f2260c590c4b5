SELECT 'fact' AS table_name, count(*) AS row_count, sum(total_value)::DOUBLE AS total_vendas FROM prior_fact
UNION ALL SELECT 'dim_country', count(*), NULL FROM prior_country
UNION ALL SELECT 'dim_date', count(*), NULL FROM prior_date
UNION ALL SELECT 'dim_customer', count(*), NULL FROM prior_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM prior_product
