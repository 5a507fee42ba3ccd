-- Customers with no invoice, ignoring invoices without a customer.
SELECT p.CustomerId, p.FirstName, p.LastName, p.Company, p.Address, p.City, p.State, p.Country, p.PostalCode, p.Phone, p.Fax, p.Email, p.SupportRepId FROM patron p
WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.CustomerId = p.CustomerId)
