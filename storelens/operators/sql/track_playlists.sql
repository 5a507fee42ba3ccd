-- For every track, its distinct playlist names sorted by code point.
SELECT t.TrackId, x.Playlists
FROM track t LEFT JOIN (
  SELECT pt.TrackId, string_agg(DISTINCT pl.Name, ', ' ORDER BY pl.Name COLLATE "binary") AS Playlists
  FROM playlisttrack pt JOIN playlist pl ON pt.PlaylistId = pl.PlaylistId
  WHERE pl.Name IS NOT NULL GROUP BY pt.TrackId
) x ON t.TrackId = x.TrackId
