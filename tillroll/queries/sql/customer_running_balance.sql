SELECT line_id, customerid, line_time, row_number() OVER entries AS entry_no,
    coalesce(amount, 0)::DOUBLE AS total_value, (sum(coalesce(amount, 0)) OVER entries)::DOUBLE AS balance
FROM timed
WHERE customerid IS NOT NULL AND line_time IS NOT NULL
WINDOW entries AS (PARTITION BY customerid ORDER BY line_time, line_id)
