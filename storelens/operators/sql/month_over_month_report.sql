-- Each monthly measure beside its value in the previous month that had sales.
WITH sd AS (
  SELECT l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), m AS (
  SELECT CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
         CAST(sum(TotalSales) AS DECIMAL(31,2)) AS s,
         count(DISTINCT TrackId) AS tr, count(DISTINCT CustomerId) AS cu
  FROM sd GROUP BY 1, 2
)
SELECT Year, Month,
       s AS CurrentMonthSales, lag(s) OVER (ORDER BY Year, Month) AS PreviousMonthSales,
       tr AS CurrentMonthTracks, lag(tr) OVER (ORDER BY Year, Month) AS PreviousMonthTrack,
       cu AS CurrentMonthCustomers, lag(cu) OVER (ORDER BY Year, Month) AS PreviousMonthCustomers
FROM m
ORDER BY Year, Month
