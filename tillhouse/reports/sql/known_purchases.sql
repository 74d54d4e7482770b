SELECT *
FROM purchase_rows
JOIN stored_dates USING (date_key)
JOIN stored_customers USING (customer_key)
WHERE customer_id <> '-1'
