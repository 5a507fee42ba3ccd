-- Per source table: rows, rows with a null key, repeated rows and rows with a dangling reference.
SELECT 'employee' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE EmployeeId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee)) AS repeated_rows,
       count(*) FILTER (WHERE (x.ReportsTo IS NOT NULL AND x.ReportsTo NOT IN (SELECT EmployeeId FROM employee WHERE EmployeeId IS NOT NULL))) AS dangling_refs
FROM employee x
UNION ALL
SELECT 'mediatype' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE MediaTypeId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mediatype)) AS repeated_rows,
       count(*) FILTER (WHERE FALSE) AS dangling_refs
FROM mediatype x
UNION ALL
SELECT 'genre' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE GenreId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM genre)) AS repeated_rows,
       count(*) FILTER (WHERE FALSE) AS dangling_refs
FROM genre x
UNION ALL
SELECT 'artist' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE ArtistId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM artist)) AS repeated_rows,
       count(*) FILTER (WHERE FALSE) AS dangling_refs
FROM artist x
UNION ALL
SELECT 'album' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE AlbumId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM album)) AS repeated_rows,
       count(*) FILTER (WHERE (x.ArtistId IS NOT NULL AND x.ArtistId NOT IN (SELECT ArtistId FROM artist WHERE ArtistId IS NOT NULL))) AS dangling_refs
FROM album x
UNION ALL
SELECT 'track' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE TrackId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track)) AS repeated_rows,
       count(*) FILTER (WHERE (x.AlbumId IS NOT NULL AND x.AlbumId NOT IN (SELECT AlbumId FROM album WHERE AlbumId IS NOT NULL)) OR (x.MediaTypeId IS NOT NULL AND x.MediaTypeId NOT IN (SELECT MediaTypeId FROM mediatype WHERE MediaTypeId IS NOT NULL)) OR (x.GenreId IS NOT NULL AND x.GenreId NOT IN (SELECT GenreId FROM genre WHERE GenreId IS NOT NULL))) AS dangling_refs
FROM track x
UNION ALL
SELECT 'playlist' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE PlaylistId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist)) AS repeated_rows,
       count(*) FILTER (WHERE FALSE) AS dangling_refs
FROM playlist x
UNION ALL
SELECT 'playlisttrack' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE PlaylistId IS NULL OR TrackId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM playlisttrack)) AS repeated_rows,
       count(*) FILTER (WHERE (x.PlaylistId IS NOT NULL AND x.PlaylistId NOT IN (SELECT PlaylistId FROM playlist WHERE PlaylistId IS NOT NULL)) OR (x.TrackId IS NOT NULL AND x.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL))) AS dangling_refs
FROM playlisttrack x
UNION ALL
SELECT 'patron' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE CustomerId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patron)) AS repeated_rows,
       count(*) FILTER (WHERE (x.SupportRepId IS NOT NULL AND x.SupportRepId NOT IN (SELECT EmployeeId FROM employee WHERE EmployeeId IS NOT NULL))) AS dangling_refs
FROM patron x
UNION ALL
SELECT 'invoice' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE InvoiceId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice)) AS repeated_rows,
       count(*) FILTER (WHERE (x.CustomerId IS NOT NULL AND x.CustomerId NOT IN (SELECT CustomerId FROM patron WHERE CustomerId IS NOT NULL))) AS dangling_refs
FROM invoice x
UNION ALL
SELECT 'invoiceline' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE InvoiceLineId IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoiceline)) AS repeated_rows,
       count(*) FILTER (WHERE (x.InvoiceId IS NOT NULL AND x.InvoiceId NOT IN (SELECT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL)) OR (x.TrackId IS NOT NULL AND x.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL))) AS dangling_refs
FROM invoiceline x
UNION ALL
SELECT 'new_invoiceline' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE FALSE) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM new_invoiceline)) AS repeated_rows,
       count(*) FILTER (WHERE (x.InvoiceId IS NOT NULL AND x.InvoiceId NOT IN (SELECT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL)) OR (x.TrackId IS NOT NULL AND x.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL))) AS dangling_refs
FROM new_invoiceline x
