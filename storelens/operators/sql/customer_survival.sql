-- Kaplan-Meier estimate of buyers still buying after so many whole months, as of 2024-12-31.
WITH c AS (
  SELECT i.CustomerId, min(i.InvoiceDate) AS a, max(i.InvoiceDate) AS last_purchase
  FROM invoice i
  JOIN patron p ON i.CustomerId = p.CustomerId
  JOIN employee e ON p.SupportRepId = e.EmployeeId
  WHERE i.InvoiceDate <= TIMESTAMP '2024-12-31'
  GROUP BY i.CustomerId
), ends AS (
  SELECT a, last_purchase < TIMESTAMP '2024-06-30' AS lost,
         CASE WHEN last_purchase < TIMESTAMP '2024-06-30' THEN last_purchase ELSE greatest(a, TIMESTAMP '2024-06-30') END AS b
  FROM c
), tenures AS (
  SELECT CAST(12 * (year(b) - year(a)) + month(b) - month(a)
              - CASE WHEN (day(b), CAST(b AS TIME)) < (day(a), CAST(a AS TIME)) THEN 1 ELSE 0 END AS INTEGER) AS months,
         count(*) FILTER (lost) AS churned, count(*) FILTER (NOT lost) AS censored
  FROM ends GROUP BY 1
), risks AS (
  SELECT months, CAST(sum(churned + censored) OVER (ORDER BY months DESC) AS BIGINT) AS at_risk, churned, censored FROM tenures
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY months) AS survival FROM risks
