-- CSV invoice lines with descriptions over 10 characters, with length and weekday.
WITH csv_lines AS (
    SELECT nullif(InvoiceNo, '') AS InvoiceNo, nullif(StockCode, '') AS StockCode,
        nullif(Description, '') AS Description, nullif(Quantity, '') AS Quantity,
        nullif(InvoiceDate, '') AS InvoiceDate, nullif(UnitPrice, '') AS UnitPrice,
        nullif(CustomerID, '') AS CustomerID, nullif(Country, '') AS Country
    FROM invoice_lines
)
SELECT *, CAST(length(Description) AS INTEGER) AS DescriptionLength,
    CAST(dayofweek(CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END) + 1 AS INTEGER) AS InvoiceDayOfWeek
FROM csv_lines
WHERE length(Description) > 10
