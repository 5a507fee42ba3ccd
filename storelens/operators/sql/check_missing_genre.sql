-- Tracks without a genre id.
SELECT 'Genre_missing' AS Checktype, CAST(sum(CASE WHEN GenreId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS result FROM track
