-- Tracks with no playlist entry.
SELECT t.TrackId FROM track t WHERE NOT EXISTS (SELECT 1 FROM playlisttrack pt WHERE pt.TrackId = t.TrackId)
