-- Tracks on more than one playlist id.
SELECT TrackId AS trackId, count(DISTINCT PlaylistId) AS pcount FROM playlisttrack GROUP BY TrackId HAVING count(DISTINCT PlaylistId) > 1
