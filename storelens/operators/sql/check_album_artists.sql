-- Album ids whose rows name more than one distinct artist.
SELECT 'artist count' AS Checktype, count(*) AS result
FROM (SELECT AlbumId FROM album GROUP BY AlbumId HAVING count(DISTINCT ArtistId) > 1)
