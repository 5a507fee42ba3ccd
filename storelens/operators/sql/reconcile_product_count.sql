-- Track rows beside product summary rows.
SELECT (SELECT count(*) FROM track) AS TrackRows, count(*) AS SummaryRows
FROM track t
JOIN (SELECT DISTINCT AlbumId, ArtistId FROM album) a ON t.AlbumId = a.AlbumId
JOIN mediatype mt ON t.MediaTypeId = mt.MediaTypeId
JOIN genre g ON t.GenreId = g.GenreId
JOIN artist ar ON a.ArtistId = ar.ArtistId
