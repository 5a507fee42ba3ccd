-- Distinct album rows without an artist id.
SELECT 'artist_missing' AS Checktype, CAST(sum(CASE WHEN ArtistId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS result FROM (SELECT DISTINCT * FROM album)
