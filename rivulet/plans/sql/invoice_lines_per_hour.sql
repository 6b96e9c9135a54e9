-- Invoice lines per hour of readable invoice time.
WITH timed AS (SELECT CASE
            WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
        END AS invoice_time FROM invoice_lines)
SELECT to_timestamp((epoch_us(invoice_time) // 3600000000 - 0) * 3600) AS window_start,
    to_timestamp((epoch_us(invoice_time) // 3600000000 - 0) * 3600) + INTERVAL 1 HOUR AS window_end,
    count(*) AS count
FROM timed
WHERE invoice_time IS NOT NULL
GROUP BY 1, 2
