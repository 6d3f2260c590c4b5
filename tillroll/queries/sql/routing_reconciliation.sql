SELECT route, in_fact, count(line_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0)::DOUBLE AS total_value
FROM (
    VALUES ('Sale', true), ('Fee', true), ('Cancellation', true), ('Cancelled charge', false), ('Not positive', false)
) routes (route, in_fact)
LEFT JOIN timed USING (route)
GROUP BY route, in_fact
