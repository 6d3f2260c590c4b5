-- The terms that the other statements use. They are written for clarity, not for speed.
WITH
timed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') AND invoicedate NOT LIKE '%/0000 %'
                AND invoicedate NOT LIKE '% 24:%'
            THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END AS line_time,
        quantity::DECIMAL(19, 0) * unitprice::DECIMAL(19, 4) AS amount,
        CASE
            WHEN invoiceno[1] IN ('C', 'A') AND stockcode IN ('C2', 'DOT', 'POST') THEN 'Cancelled charge'
            WHEN invoiceno[1] IN ('C', 'A') THEN 'Cancellation'
            WHEN stockcode IN ('C2', 'DOT', 'POST', 'AMAZONFEE') THEN 'Fee'
            WHEN quantity > 0 AND unitprice > 0 THEN 'Sale'
            ELSE 'Not positive'
        END AS route,
        coalesce(customerid || '.0', if(route = 'Sale', 'Unknown', 'nan')) AS customer_key
    FROM invoice_lines
),
first_descriptions AS (
    SELECT stockcode, arg_min(description, line_id) AS first_description
    FROM invoice_lines
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
),
silver AS (
    SELECT timed.* REPLACE (coalesce(first_description, description) AS description, line_time AS invoicedate)
    FROM timed LEFT JOIN first_descriptions USING (stockcode)
),
silver_copies AS (
    SELECT *, min(line_id) OVER (
        PARTITION BY invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
            data_ingestao, fonte_arquivos
    ) AS first_line_id
    FROM silver
),
silver_cells AS (
    UNPIVOT (
        SELECT count(*) AS n, count(COLUMNS(* EXCLUDE (line_id, line_time, amount, route, customer_key))) FROM silver
    ) ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE filled
),
sales AS (SELECT * FROM timed WHERE route = 'Sale'),
customer_sales AS (SELECT * FROM sales WHERE customerid IS NOT NULL AND line_time IS NOT NULL),
returned AS (SELECT * FROM timed WHERE quantity < 0 AND invoiceno LIKE 'C%'),
baskets AS (SELECT DISTINCT invoiceno, stockcode FROM sales WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL),
countries AS (SELECT row_number() OVER (ORDER BY min(line_id)) AS countryid, country FROM timed GROUP BY country),
dates AS (SELECT row_number() OVER (ORDER BY min(line_id)) AS dateid, line_time FROM timed GROUP BY line_time),
facts AS (
    SELECT timed.*, countryid, dateid
    FROM timed
    JOIN countries ON timed.country IS NOT DISTINCT FROM countries.country
    JOIN dates ON timed.line_time IS NOT DISTINCT FROM dates.line_time
    WHERE route IN ('Sale', 'Fee', 'Cancellation')
),
export_text AS (
    -- A blob prints its unprintable bytes as \xNN, and in ISO-8859-1 a byte is its own code point.
    SELECT
        file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS line_no,
        string_split(raw_line::VARCHAR, '\x') AS pieces,
        concat(pieces[1], array_to_string([chr(('0x' || p[:2])::INTEGER) || p[3:] FOR p IN pieces[2:]], '')) AS text
    FROM invoice_csv
),
export_fields AS (
    SELECT
        file_name,
        line_no,
        text,
        regexp_full_match(text || ',', '(?s)(("([^"]|"")*"|[^",][^,]*|),){8}') AS well_formed,
        regexp_extract_all(text || ',', '(?s)("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS unquoted,
        [
            if(f IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ), NULL, f)
            FOR f IN unquoted
        ] AS fields
    FROM export_text
),
export_lines AS (
    SELECT
        file_name,
        line_no,
        text,
        fields[1] AS invoiceno,
        fields[2] AS stockcode,
        fields[3] AS description,
        try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS quantity,
        fields[5] AS invoicedate,
        try_cast(regexp_extract(fields[6], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 4)) AS unitprice,
        try_cast(regexp_extract(fields[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customerid,
        fields[8] AS country,
        CASE
            WHEN line_no = 1 THEN 'header'
            WHEN text = '' THEN 'empty_lines'
            WHEN NOT well_formed THEN 'bad_shape'
            WHEN (fields[4] IS NOT NULL AND quantity IS NULL) OR (fields[6] IS NOT NULL AND unitprice IS NULL)
                OR (fields[7] IS NOT NULL AND customerid IS NULL) THEN 'bad_number'
            ELSE 'accepted'
        END AS verdict
    FROM export_fields
)
