-- Revenue, distinct tracks and distinct customers per calendar month of the sales detail.
WITH sd AS (
  SELECT l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
)
SELECT CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(sum(TotalSales) AS DECIMAL(31,2)) AS TotalSales,
       count(DISTINCT TrackId) AS TotalTracks,
       count(DISTINCT CustomerId) AS TotalCustomers
FROM sd
GROUP BY 1, 2
ORDER BY 1, 2
