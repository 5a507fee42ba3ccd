-- Customer 4's revenue over all invoices at any date.
SELECT CAST(sum(il.UnitPrice * il.Quantity) AS DECIMAL(31,2)) AS TotalSales
FROM invoice i JOIN (SELECT DISTINCT * FROM invoiceline) il ON i.InvoiceId = il.InvoiceId
WHERE i.CustomerId = 4
