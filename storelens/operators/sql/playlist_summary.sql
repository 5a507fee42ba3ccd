-- Per playlist: distinct existing tracks and the revenue of their sales lines.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), entries AS (
  SELECT DISTINCT pt.PlaylistId, pt.TrackId FROM playlisttrack pt JOIN track t ON pt.TrackId = t.TrackId
), per AS (
  SELECT e.PlaylistId, count(DISTINCT e.TrackId) AS tracks FROM entries e GROUP BY e.PlaylistId
), rev AS (
  SELECT e.PlaylistId, sum(sd.TotalSales) AS TotalSales
  FROM entries e JOIN sd ON e.TrackId = sd.TrackId GROUP BY e.PlaylistId
)
SELECT pl.PlaylistId, pl.Name, coalesce(per.tracks, 0) AS tracks, CAST(rev.TotalSales AS DECIMAL(31,2)) AS TotalSales
FROM playlist pl LEFT JOIN per ON pl.PlaylistId = per.PlaylistId LEFT JOIN rev ON pl.PlaylistId = rev.PlaylistId
