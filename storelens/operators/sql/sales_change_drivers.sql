-- Each month's revenue, split by what its customers did in the previous month with sales.
WITH spent AS (
  SELECT i.CustomerId, date_trunc('month', i.InvoiceDate) AS m, coalesce(sum(l.UnitPrice * l.Quantity), 0) AS amount
  FROM (SELECT DISTINCT * FROM invoiceline) l
  JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY 1, 2
), months AS (SELECT m, lag(m) OVER (ORDER BY m) AS pm FROM (SELECT DISTINCT m FROM spent)),
first_months AS (SELECT CustomerId, min(m) AS first_m FROM spent GROUP BY 1),
pairs AS (
  SELECT months.m, months.pm, f.first_m, cur.amount AS now, prev.amount AS before
  FROM months CROSS JOIN first_months f
  LEFT JOIN spent cur ON cur.m = months.m AND cur.CustomerId = f.CustomerId
  LEFT JOIN spent prev ON prev.m = months.pm AND prev.CustomerId = f.CustomerId
)
SELECT CAST(year(m) AS INTEGER) AS Year, CAST(month(m) AS INTEGER) AS Month,
       CAST(coalesce(sum(before), 0) AS DECIMAL(31,2)) AS PreviousSales,
       CAST(coalesce(sum(now) FILTER (first_m = m), 0) AS DECIMAL(31,2)) AS NewSales,
       CAST(coalesce(sum(now) FILTER (first_m < m AND before IS NULL), 0) AS DECIMAL(31,2)) AS ReturnedSales,
       CAST(coalesce(sum(now - before) FILTER (now > before), 0) AS DECIMAL(31,2)) AS IncreasedSales,
       CAST(coalesce(sum(now - before) FILTER (now < before), 0) AS DECIMAL(31,2)) AS DecreasedSales,
       CAST(coalesce(-sum(before) FILTER (now IS NULL), 0) AS DECIMAL(31,2)) AS LostSales,
       CAST(coalesce(sum(now), 0) AS DECIMAL(31,2)) AS CurrentSales
FROM pairs GROUP BY m
