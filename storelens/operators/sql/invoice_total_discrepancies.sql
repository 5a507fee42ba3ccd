-- Each invoice whose Total differs from the sum of its distinct lines.
SELECT i.InvoiceId, i.Total, CAST(l.LineTotal AS DECIMAL(31,2)) AS LineTotal,
       CAST(i.Total - l.LineTotal AS DECIMAL(32,2)) AS Difference
FROM invoice i JOIN (SELECT InvoiceId, sum(UnitPrice * Quantity) AS LineTotal FROM (SELECT DISTINCT * FROM invoiceline) GROUP BY InvoiceId) l ON i.InvoiceId = l.InvoiceId
WHERE i.Total <> l.LineTotal
