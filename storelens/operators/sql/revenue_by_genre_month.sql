-- Lines, quantity and revenue per month and genre id.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
)
SELECT CAST(year(sd.InvoiceDate) AS INTEGER) AS Year, CAST(month(sd.InvoiceDate) AS INTEGER) AS Month,
       t.GenreId, g.Name AS Genre, count(*) AS lines, CAST(sum(sd.Quantity) AS BIGINT) AS TotalQty,
       CAST(sum(sd.TotalSales) AS DECIMAL(31,2)) AS TotalSales
FROM sd JOIN track t ON sd.TrackId = t.TrackId
LEFT JOIN genre g ON t.GenreId = g.GenreId
GROUP BY 1, 2, 3, 4
