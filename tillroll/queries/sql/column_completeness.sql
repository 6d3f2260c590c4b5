SELECT column_name, filled, n - filled AS missing, 100 * filled / nullif(n, 0) AS pct FROM silver_cells ORDER BY pct
