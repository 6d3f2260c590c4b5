SELECT
    stockcode,
    coalesce(first_description, previous_description) AS productdescription,
    previous_description,
    CASE
        WHEN target.stockcode IS NULL THEN 'inserted'
        WHEN productdescription IS DISTINCT FROM previous_description THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (
    SELECT stockcode, min(productdescription) AS previous_description
    FROM prior_product WHERE stockcode IS NOT NULL GROUP BY stockcode
) target
FULL JOIN first_descriptions USING (stockcode)
