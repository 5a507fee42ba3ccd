-- Tracks sold at more than one price.
SELECT TrackId AS trackId, count(DISTINCT UnitPrice) AS up_count FROM invoiceline GROUP BY TrackId HAVING count(DISTINCT UnitPrice) > 1
