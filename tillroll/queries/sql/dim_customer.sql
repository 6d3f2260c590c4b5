SELECT customer_key AS customerid, first(countryid ORDER BY route <> 'Sale', route <> 'Fee', line_id) AS countryid
FROM facts
GROUP BY customer_key
UNION ALL SELECT 'Unknown', NULL WHERE 'Unknown' NOT IN (SELECT customer_key FROM facts)
