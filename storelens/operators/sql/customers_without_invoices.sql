-- Customers whose id is NOT IN the invoices' customer ids.
SELECT p.CustomerId, p.FirstName, p.LastName, p.Company, p.Address, p.City, p.State, p.Country, p.PostalCode, p.Phone, p.Fax, p.Email, p.SupportRepId FROM patron p WHERE p.CustomerId NOT IN (SELECT CustomerId FROM invoice)
