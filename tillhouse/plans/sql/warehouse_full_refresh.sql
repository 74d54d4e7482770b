SELECT
    fact_table, fact_key, invoice_no, date, time_of_day, stock_code, description,
    CASE WHEN fact_table <> 'fact_inventory_adjustments' THEN customer_id END AS customer_id,
    CASE WHEN fact_table <> 'fact_inventory_adjustments' THEN market.country_name END
        AS country_name,
    quantity, unit_price, total_amount, kind
FROM refreshed_facts
JOIN build_dim_date USING (date_key)
JOIN day_parts USING (time_key)
JOIN build_dim_product USING (product_key)
JOIN build_dim_customer USING (customer_key)
JOIN build_dim_country AS market USING (country_key)
