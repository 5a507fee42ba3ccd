-- Source rows each snapshot leaves out, by the first reason that applies.
WITH reasons(snapshot, reason) AS (VALUES
  ('customers_summary', 'agent missing'), ('customers_summary', 'only future invoices'),
  ('products_summary', 'album missing'), ('products_summary', 'media type missing'),
  ('products_summary', 'genre missing'), ('products_summary', 'artist missing'),
  ('sales_detail', 'invoice missing'), ('sales_detail', 'customer missing'),
  ('sales_detail', 'track missing'), ('sales_detail', 'after as_of')
), c AS (
  SELECT 'customers_summary' AS snapshot,
    CASE WHEN p.SupportRepId IS NULL OR NOT EXISTS (SELECT 1 FROM employee e WHERE e.EmployeeId = p.SupportRepId) THEN 'agent missing'
         WHEN EXISTS (SELECT 1 FROM invoice i WHERE i.CustomerId = p.CustomerId)
          AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.CustomerId = p.CustomerId AND i.InvoiceDate <= TIMESTAMP '2024-12-31 00:00:00')
         THEN 'only future invoices' END AS reason
  FROM patron p
), t AS (
  SELECT 'products_summary' AS snapshot,
    CASE WHEN NOT EXISTS (SELECT 1 FROM album a WHERE a.AlbumId = t.AlbumId) THEN 'album missing'
         WHEN NOT EXISTS (SELECT 1 FROM mediatype m WHERE m.MediaTypeId = t.MediaTypeId) THEN 'media type missing'
         WHEN NOT EXISTS (SELECT 1 FROM genre g WHERE g.GenreId = t.GenreId) THEN 'genre missing'
         WHEN NOT EXISTS (SELECT 1 FROM album a JOIN artist ar ON a.ArtistId = ar.ArtistId WHERE a.AlbumId = t.AlbumId) THEN 'artist missing'
    END AS reason
  FROM track t
), s AS (
  SELECT 'sales_detail' AS snapshot,
    CASE WHEN i.InvoiceId IS NULL THEN 'invoice missing'
         WHEN NOT EXISTS (SELECT 1 FROM patron p WHERE p.CustomerId = i.CustomerId) THEN 'customer missing'
         WHEN NOT EXISTS (SELECT 1 FROM track t WHERE t.TrackId = l.TrackId) THEN 'track missing'
         WHEN i.InvoiceDate > TIMESTAMP '2024-12-31 00:00:00' THEN 'after as_of'
    END AS reason
  FROM (SELECT DISTINCT * FROM invoiceline) l LEFT JOIN invoice i ON l.InvoiceId = i.InvoiceId
), all_rows AS (SELECT * FROM c UNION ALL SELECT * FROM t UNION ALL SELECT * FROM s)
SELECT r.snapshot, r.reason, count(a.reason) AS rows
FROM reasons r LEFT JOIN all_rows a ON r.snapshot = a.snapshot AND r.reason = a.reason
GROUP BY r.snapshot, r.reason
