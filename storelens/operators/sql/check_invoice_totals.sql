-- Invoices whose Total differs from the sum of their distinct lines.
SELECT 'discrepancies checks for sales between invoice line and invoice' AS Checktype, count(*) AS result
FROM invoice i JOIN (SELECT InvoiceId, sum(UnitPrice * Quantity) AS LineTotal FROM (SELECT DISTINCT * FROM invoiceline) GROUP BY InvoiceId) l ON i.InvoiceId = l.InvoiceId
WHERE i.Total <> l.LineTotal
