SELECT column_name, n - filled AS missing FROM silver_cells WHERE filled < n ORDER BY missing DESC
