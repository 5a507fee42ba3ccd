-- Customers whose e-mail address belongs to a smaller customer id as well, and their invoices.
WITH keyed AS (
  SELECT CustomerId, lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS email_key FROM patron
), merged AS (
  SELECT k.CustomerId, s.SurvivorId
  FROM keyed k JOIN (SELECT email_key, min(CustomerId) AS SurvivorId FROM keyed WHERE email_key <> '' GROUP BY 1) s USING (email_key)
  WHERE k.CustomerId <> s.SurvivorId
)
SELECT m.CustomerId, m.SurvivorId, (SELECT count(*) FROM invoice i WHERE i.CustomerId = m.CustomerId) AS moved_invoices FROM merged m
