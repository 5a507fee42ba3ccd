-- Per sold track, its distinct non-null prices in ascending numeric order, as text.
SELECT TrackId AS trackId,
       string_agg(CAST(UnitPrice AS VARCHAR), ', ' ORDER BY UnitPrice) AS changed_UnitPrice
FROM (SELECT DISTINCT TrackId, UnitPrice FROM invoiceline)
GROUP BY TrackId
