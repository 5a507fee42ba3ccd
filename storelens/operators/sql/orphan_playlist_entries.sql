-- The playlist id of each distinct entry whose playlist id is NOT IN the playlists.
SELECT PlaylistId FROM (SELECT DISTINCT PlaylistId, TrackId FROM playlisttrack) WHERE PlaylistId NOT IN (SELECT PlaylistId FROM playlist)
