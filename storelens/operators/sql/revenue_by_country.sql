-- Buyers, invoices and revenue per customer country.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
)
SELECT p.Country, count(DISTINCT sd.CustomerId) AS buyers, count(DISTINCT sd.InvoiceId) AS invoices,
       CAST(sum(sd.TotalSales) AS DECIMAL(31,2)) AS TotalSales
FROM sd JOIN patron p ON sd.CustomerId = p.CustomerId
GROUP BY p.Country
