SELECT src_row, country_key, customer_key, product_key, is_physical, date_key, time_key
FROM accepted_lines
LEFT JOIN stored_countries USING (country_name)
LEFT JOIN stored_customers USING (customer_id)
LEFT JOIN stored_products USING (stock_code)
