-- Distinct invoice lines whose invoice does not exist.
SELECT DISTINCT l.* FROM invoiceline l WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.InvoiceId = l.InvoiceId)
