-- Tracks without a media type id.
SELECT 'MediaType_missing' AS Checktype, CAST(sum(CASE WHEN MediaTypeId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS result FROM track
