-- Customers sharing a trimmed, lower-cased e-mail address with another customer id.
WITH k AS (
  SELECT CustomerId, lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS email_key FROM patron
), g AS (
  SELECT email_key, count(DISTINCT CustomerId) AS group_size FROM k
  WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(DISTINCT CustomerId) >= 2
)
SELECT k.CustomerId, k.email_key, g.group_size FROM k JOIN g ON k.email_key = g.email_key
