-- Every invoice line as read back from CSV, under load stamp 20240315000000.
WITH csv_lines AS (
    SELECT nullif(InvoiceNo, '') AS InvoiceNo, nullif(StockCode, '') AS StockCode,
        nullif(Description, '') AS Description, nullif(Quantity, '') AS Quantity,
        nullif(InvoiceDate, '') AS InvoiceDate, nullif(UnitPrice, '') AS UnitPrice,
        nullif(CustomerID, '') AS CustomerID, nullif(Country, '') AS Country
    FROM invoice_lines
)
SELECT *, '20240315000000' AS p_date FROM csv_lines
