SELECT
    coalesce(buyer.country_name, 'nan') AS home_country,
    market.country_name AS sale_country,
    nullif(home_country, 'nan') <> sale_country AS is_cross_border,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT invoice_no) AS invoices,
    sum(total_amount) AS net_amount
FROM stored_sales
JOIN stored_customers AS buyer USING (customer_key)
JOIN stored_countries AS market USING (country_key)
WHERE customer_id <> '-1'
GROUP BY home_country, sale_country
