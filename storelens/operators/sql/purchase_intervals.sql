-- Per repeat customer: invoices and the mean and longest gap in days between consecutive ones.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), inv AS (SELECT DISTINCT CustomerId, InvoiceId, InvoiceDate FROM sd),
gaps AS (
  SELECT CustomerId,
         epoch_us(InvoiceDate) - lag(epoch_us(InvoiceDate)) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate) AS g
  FROM inv
)
SELECT CustomerId, count(*) AS invoices, avg(g) / 86400000000.0 AS mean_gap_days,
       max(g) / 86400000000.0 AS max_gap_days
FROM gaps GROUP BY CustomerId HAVING count(*) >= 2
