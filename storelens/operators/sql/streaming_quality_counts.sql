-- The three missing-id track checks over all streamed track rows.
SELECT 'Album_missing' AS Checktype, CAST(sum(CASE WHEN AlbumId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS result FROM track
UNION ALL SELECT 'MediaType_missing', CAST(sum(CASE WHEN MediaTypeId IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM track
UNION ALL SELECT 'Genre_missing', CAST(sum(CASE WHEN GenreId IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM track
