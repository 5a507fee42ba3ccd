-- Invoices loaded after the first load that followed the end of the month they are dated in.
SELECT i.InvoiceId, i.CustomerId, i.InvoiceDate, i.Total, l.LoadedAt, r.ReportedAt,
       CAST(date_diff('day', CAST(i.InvoiceDate AS DATE), CAST(l.LoadedAt AS DATE)) AS INTEGER) AS days_late
FROM invoice i
JOIN invoice_load l USING (InvoiceId)
JOIN (
  SELECT m.InvoiceMonth, min(o.LoadedAt) AS ReportedAt
  FROM (SELECT DISTINCT date_trunc('month', InvoiceDate) AS InvoiceMonth FROM invoice) m
  JOIN (SELECT DISTINCT LoadedAt FROM invoice_load) o ON o.LoadedAt >= m.InvoiceMonth + INTERVAL 1 MONTH
  GROUP BY m.InvoiceMonth
) r ON r.InvoiceMonth = date_trunc('month', i.InvoiceDate)
WHERE l.LoadedAt > r.ReportedAt
