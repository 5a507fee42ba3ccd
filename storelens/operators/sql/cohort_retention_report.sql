-- Distinct customers per first-purchase month and whole months since the first purchase.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), f AS (SELECT CustomerId, min(InvoiceDate) AS fp FROM sd GROUP BY CustomerId),
cells AS (
  SELECT CAST(date_trunc('month', f.fp) AS DATE) AS cm, CAST(12 * (year(sd.InvoiceDate) - year(f.fp)) + month(sd.InvoiceDate) - month(f.fp)
       - CASE WHEN day(sd.InvoiceDate) < day(f.fp)
                OR (day(sd.InvoiceDate) = day(f.fp) AND CAST(sd.InvoiceDate AS TIME) < CAST(f.fp AS TIME))
              THEN 1 ELSE 0 END AS INTEGER) AS Duration, sd.CustomerId
  FROM sd JOIN f ON sd.CustomerId = f.CustomerId
)
SELECT strftime(cm, '%Y-%b') AS Cohort, Duration, count(DISTINCT CustomerId) AS Total
FROM cells GROUP BY cm, Duration ORDER BY cm, Duration
