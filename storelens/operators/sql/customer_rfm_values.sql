-- Recency in days, distinct invoices and revenue of each buying customer.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
)
SELECT CustomerId,
       CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), DATE '2024-12-31') AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceId) AS frequency,
       CAST(sum(TotalSales) AS DECIMAL(31,2)) AS monetary
FROM sd GROUP BY CustomerId
