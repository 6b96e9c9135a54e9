-- Invoice lines passing every check, with quantity, price and time typed.
WITH timed AS (SELECT *, CASE
            WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
        END AS invoice_time FROM invoice_lines)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name,
    CAST(Quantity AS BIGINT) AS line_quantity, CAST(UnitPrice AS DECIMAL(38, 18)) AS line_price,
    timezone('UTC', invoice_time) AS invoice_time
FROM timed
WHERE regexp_full_match(Quantity, '-?[0-9]+')
  AND regexp_full_match(UnitPrice, '[0-9]+(\.[0-9]+)?')
  AND invoice_time IS NOT NULL
