-- The distinct line quantities.
SELECT DISTINCT Quantity FROM invoiceline
