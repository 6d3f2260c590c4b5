SELECT run_no, table_name, load_order, if(table_name = 'metrics', 'skipped', 'loaded') AS status, rows_loaded,
    rows_loaded * run_no AS rows_after
FROM (
    SELECT *, unnest([1, 2]) AS run_no
    FROM (VALUES
        ('dim_country', 1, (SELECT count(*) FROM prior_country)),
        ('dim_date', 2, (SELECT count(*) FROM prior_date)),
        ('dim_customer', 3, (SELECT count(*) FROM prior_customer)),
        ('dim_product', 4, (SELECT count(*) FROM prior_product)),
        ('fact_all', 5, (SELECT count(*) FROM prior_fact)),
        ('metrics', 6, 0)
    ) gold (table_name, load_order, rows_loaded)
)
