-- Per track, the customers whose first purchase included it.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), f AS (SELECT CustomerId, min(InvoiceDate) AS fp FROM sd GROUP BY CustomerId)
SELECT sd.TrackId, count(DISTINCT sd.CustomerId) AS new_customers
FROM sd JOIN f ON sd.CustomerId = f.CustomerId AND sd.InvoiceDate = f.fp
GROUP BY sd.TrackId
