-- Revenue by country and genre with country subtotals and a grand total.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), x AS (
  SELECT p.Country, t.GenreId, sd.TotalSales
  FROM sd JOIN patron p ON sd.CustomerId = p.CustomerId JOIN track t ON sd.TrackId = t.TrackId
)
SELECT grouping(Country) = 0 AS by_country, grouping(GenreId) = 0 AS by_genre, Country, GenreId,
       CAST(sum(TotalSales) AS DECIMAL(31,2)) AS TotalSales
FROM x GROUP BY ROLLUP (Country, GenreId)
