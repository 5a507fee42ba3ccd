-- Invoice line rows delivered more than once.
SELECT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity, count(*) AS copies FROM invoiceline GROUP BY ALL HAVING count(*) > 1
