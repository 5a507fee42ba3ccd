-- The ten best-selling tracks by revenue in each month, ties to the smaller TrackId.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), per AS (
  SELECT CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
         TrackId, CAST(sum(TotalSales) AS DECIMAL(31,2)) AS TotalSales
  FROM sd GROUP BY 1, 2, 3 HAVING sum(TotalSales) IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY TotalSales DESC, TrackId) AS INTEGER) AS rank
  FROM per
)
SELECT Year, Month, rank, TrackId, TotalSales FROM ranked WHERE rank <= 10
