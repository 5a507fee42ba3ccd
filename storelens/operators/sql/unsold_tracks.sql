-- Tracks NOT IN the lines' track ids.
SELECT TrackId FROM track WHERE TrackId NOT IN (SELECT TrackId FROM invoiceline)
