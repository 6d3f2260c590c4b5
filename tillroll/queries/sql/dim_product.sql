SELECT stockcode, first(description ORDER BY line_id) AS productdescription FROM silver GROUP BY stockcode
