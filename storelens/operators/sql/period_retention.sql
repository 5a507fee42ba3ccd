-- Customers who bought in January 2021 and in April 2021 (ranges end at midnight of the last day).
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), a AS (
  SELECT DISTINCT CustomerId FROM sd
  WHERE InvoiceDate BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-01-31 00:00:00'
), b AS (
  SELECT DISTINCT CustomerId FROM sd
  WHERE InvoiceDate BETWEEN TIMESTAMP '2021-04-01 00:00:00' AND TIMESTAMP '2021-04-30 00:00:00'
)
SELECT count(*) AS Total FROM a JOIN b ON a.CustomerId = b.CustomerId
