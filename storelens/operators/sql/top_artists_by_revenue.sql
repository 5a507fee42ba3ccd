-- The ten artists with the highest credited revenue, ties to the smaller ArtistId.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), credits AS (
  SELECT DISTINCT a.AlbumId, a.ArtistId FROM album a JOIN artist ar ON a.ArtistId = ar.ArtistId
), per AS (
  SELECT c.ArtistId, sum(sd.TotalSales) AS TotalSales
  FROM sd JOIN track t ON sd.TrackId = t.TrackId JOIN credits c ON t.AlbumId = c.AlbumId
  GROUP BY c.ArtistId HAVING sum(sd.TotalSales) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY per.TotalSales DESC, per.ArtistId) AS INTEGER) AS rank,
       per.ArtistId, ar.Name AS Artist, CAST(per.TotalSales AS DECIMAL(31,2)) AS TotalSales
FROM per JOIN artist ar ON per.ArtistId = ar.ArtistId
ORDER BY rank LIMIT 10
