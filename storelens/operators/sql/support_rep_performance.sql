-- Customers, buyers, invoices and revenue per support agent with customers.
WITH sd AS (
  SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, i.InvoiceDate, l.TrackId, l.Quantity,
         l.UnitPrice * l.Quantity AS TotalSales
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
), served AS (
  SELECT p.SupportRepId AS EmployeeId, count(DISTINCT sd.CustomerId) AS buyers,
         count(DISTINCT sd.InvoiceId) AS invoices, sum(sd.TotalSales) AS TotalSales
  FROM sd JOIN patron p ON sd.CustomerId = p.CustomerId
  GROUP BY p.SupportRepId
), assigned AS (
  SELECT SupportRepId AS EmployeeId, count(*) AS customers FROM patron
  WHERE SupportRepId IS NOT NULL GROUP BY SupportRepId
)
SELECT e.EmployeeId, e.FirstName || ' ' || e.LastName AS EmployeeName, a.customers,
       coalesce(s.buyers, 0) AS buyers, coalesce(s.invoices, 0) AS invoices,
       CAST(s.TotalSales AS DECIMAL(31,2)) AS TotalSales
FROM employee e JOIN assigned a ON e.EmployeeId = a.EmployeeId
LEFT JOIN served s ON e.EmployeeId = s.EmployeeId
