-- Invoice lines failing a check, with the first failing check.
WITH checked AS (
    SELECT *,
        CASE
            WHEN Quantity IS NULL OR NOT regexp_full_match(Quantity, '-?[0-9]+') THEN 'quantity'
            WHEN UnitPrice IS NULL OR NOT regexp_full_match(UnitPrice, '[0-9]+(\.[0-9]+)?') THEN 'price'
            WHEN (CASE
            WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
        END) IS NULL THEN 'date'
        END AS reason
    FROM invoice_lines
)
SELECT * FROM checked WHERE reason IS NOT NULL
