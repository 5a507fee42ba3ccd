-- Revenue per media type id and its share of all revenue.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), per AS (
  SELECT t.MediaTypeId, sum(sd.TotalSales) AS TotalSales
  FROM sd JOIN track t ON sd.TrackId = t.TrackId GROUP BY t.MediaTypeId
)
SELECT per.MediaTypeId, m.Name AS MediaType, CAST(per.TotalSales AS DECIMAL(31,2)) AS TotalSales,
       CAST(per.TotalSales AS DOUBLE) / CAST((SELECT sum(TotalSales) FROM per) AS DOUBLE) AS share
FROM per LEFT JOIN mediatype m ON per.MediaTypeId = m.MediaTypeId
