-- Tracks without an album id.
SELECT 'Album_missing' AS Checktype, CAST(sum(CASE WHEN AlbumId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS result FROM track
