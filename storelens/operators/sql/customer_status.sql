-- Status and last purchase of each customer the summary keeps.
SELECT c.CustomerId, max(i.InvoiceDate) AS LastPurchaseDate,
       CASE WHEN max(i.InvoiceDate) >= TIMESTAMP '2024-06-30 00:00:00' THEN 'active' ELSE 'churn' END AS status
FROM patron c
JOIN employee e ON c.SupportRepId = e.EmployeeId
LEFT JOIN invoice i ON c.CustomerId = i.CustomerId
WHERE i.CustomerId IS NULL OR i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY c.CustomerId
