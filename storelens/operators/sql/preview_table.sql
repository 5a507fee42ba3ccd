-- The ten sales detail rows with the smallest InvoiceLineId.
SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId,
       p.FirstName || ' ' || p.LastName AS CustomerName,
       i.InvoiceDate, l.TrackId, t.Name AS TrackName, l.UnitPrice, l.Quantity,
       CAST(l.UnitPrice * l.Quantity AS DECIMAL(21,2)) AS TotalSales
FROM (SELECT DISTINCT * FROM invoiceline) l
JOIN invoice i ON l.InvoiceId = i.InvoiceId
JOIN patron p ON i.CustomerId = p.CustomerId
JOIN track t ON l.TrackId = t.TrackId
WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
ORDER BY l.InvoiceLineId LIMIT 10
