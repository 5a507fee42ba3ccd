-- Monthly revenue of the sales detail, split by whether the invoice was loaded after its month was reported.
WITH late AS (
  SELECT i.InvoiceId
  FROM invoice i
  JOIN invoice_load l USING (InvoiceId)
  WHERE l.LoadedAt > (SELECT min(o.LoadedAt) FROM invoice_load o WHERE o.LoadedAt >= date_trunc('month', i.InvoiceDate) + INTERVAL 1 MONTH)
), sd AS (
  SELECT i.InvoiceId, i.InvoiceDate, l.UnitPrice * l.Quantity AS amount, i.InvoiceId IN (SELECT InvoiceId FROM late) AS is_late
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
)
SELECT CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(coalesce(sum(amount) FILTER (NOT is_late), 0) AS DECIMAL(31,2)) AS ReportedSales,
       CAST(coalesce(sum(amount) FILTER (is_late), 0) AS DECIMAL(31,2)) AS LateSales,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) AS CurrentSales,
       count(DISTINCT InvoiceId) FILTER (is_late) AS late_invoices
FROM sd
GROUP BY 1, 2
