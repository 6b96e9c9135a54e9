-- Sales and returns of valid invoice lines per day and country.
WITH timed AS (SELECT *, CASE
            WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
        END AS invoice_time FROM invoice_lines),
valid AS (
    SELECT *, CAST(Quantity AS DOUBLE) * CAST(UnitPrice AS DOUBLE) AS value
    FROM timed
    WHERE regexp_full_match(Quantity, '-?[0-9]+')
      AND regexp_full_match(UnitPrice, '[0-9]+(\.[0-9]+)?')
      AND invoice_time IS NOT NULL
)
SELECT CAST(invoice_time AS DATE) AS day, lower(trim(Country)) AS country, count(*) AS lines,
    count(DISTINCT InvoiceNo) AS invoices,
    coalesce(sum(value) FILTER (WHERE CAST(Quantity AS BIGINT) > 0), 0) AS sales,
    coalesce(-sum(value) FILTER (WHERE CAST(Quantity AS BIGINT) < 0), 0) AS returned
FROM valid
GROUP BY 1, 2
