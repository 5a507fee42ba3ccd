-- Tracks NOT IN the playlist entries' track ids.
SELECT TrackId FROM track WHERE TrackId NOT IN (SELECT TrackId FROM playlisttrack)
