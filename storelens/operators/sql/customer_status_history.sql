-- The status of every customer on every single day, collapsed into periods.
WITH kept AS (SELECT CustomerId FROM patron WHERE SupportRepId IN (SELECT EmployeeId FROM employee)),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) s(d)),
daily AS (
  SELECT k.CustomerId, d.d, i.InvoiceDate AS last_purchase
  FROM kept k CROSS JOIN days d
  ASOF LEFT JOIN (SELECT CustomerId, InvoiceDate FROM invoice) i ON k.CustomerId = i.CustomerId AND d.d >= i.InvoiceDate
), judged AS (
  SELECT CustomerId, d, CASE WHEN last_purchase >= d - INTERVAL 6 MONTH THEN 'active' ELSE 'churn' END AS status
  FROM daily
  WHERE last_purchase IS NOT NULL OR CustomerId NOT IN (SELECT CustomerId FROM invoice WHERE CustomerId IS NOT NULL)
), runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY CustomerId, status ORDER BY d) AS INTEGER) AS run FROM judged
)
SELECT CustomerId, status, min(d) AS valid_from, max(d) AS valid_to FROM runs GROUP BY CustomerId, status, run
