-- Distinct country values.
SELECT DISTINCT Country FROM invoice_lines
