-- Tracks whose set album, media type or genre id names no row.
SELECT * FROM (
  SELECT t.TrackId,
         t.AlbumId IS NOT NULL AND t.AlbumId NOT IN (SELECT AlbumId FROM album WHERE AlbumId IS NOT NULL) AS bad_album,
         t.MediaTypeId IS NOT NULL AND t.MediaTypeId NOT IN (SELECT MediaTypeId FROM mediatype WHERE MediaTypeId IS NOT NULL) AS bad_media_type,
         t.GenreId IS NOT NULL AND t.GenreId NOT IN (SELECT GenreId FROM genre WHERE GenreId IS NOT NULL) AS bad_genre
  FROM track t
) WHERE bad_album OR bad_media_type OR bad_genre
