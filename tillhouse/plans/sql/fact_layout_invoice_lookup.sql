SELECT * FROM stored_facts SEMI JOIN invoice_lines USING (invoice_no)
