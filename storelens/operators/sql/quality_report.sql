-- The six quality checks as one table.
SELECT 'artist count' AS Checktype, count(*) AS result
FROM (SELECT AlbumId FROM album GROUP BY AlbumId HAVING count(DISTINCT ArtistId) > 1)
UNION ALL SELECT 'Album_missing', CAST(sum(CASE WHEN AlbumId IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM track
UNION ALL SELECT 'MediaType_missing', CAST(sum(CASE WHEN MediaTypeId IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM track
UNION ALL SELECT 'Genre_missing', CAST(sum(CASE WHEN GenreId IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM track
UNION ALL SELECT 'artist_missing', CAST(sum(CASE WHEN ArtistId IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM (SELECT DISTINCT * FROM album)
UNION ALL SELECT 'discrepancies checks for sales between invoice line and invoice', count(*)
FROM invoice i JOIN (SELECT InvoiceId, sum(UnitPrice * Quantity) AS LineTotal FROM (SELECT DISTINCT * FROM invoiceline) GROUP BY InvoiceId) l ON i.InvoiceId = l.InvoiceId WHERE i.Total <> l.LineTotal
