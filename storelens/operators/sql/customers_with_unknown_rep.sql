-- Customers whose support agent id is NOT IN the employee ids.
SELECT p.CustomerId, p.FirstName, p.LastName, p.Company, p.Address, p.City, p.State, p.Country, p.PostalCode, p.Phone, p.Fax, p.Email, p.SupportRepId FROM patron p WHERE p.SupportRepId NOT IN (SELECT EmployeeId FROM employee)
