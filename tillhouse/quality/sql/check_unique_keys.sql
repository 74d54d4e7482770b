SELECT
    table_name,
    column_name,
    count(*) FILTER (copies > 1) AS repeated_values,
    coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS violations,
    coalesce(max(copies), 0) AS max_copies
FROM (
    VALUES
        ('dim_date', 'date_key'),
        ('dim_country', 'country_key'), ('dim_country', 'country_name'),
        ('dim_customer', 'customer_key'), ('dim_customer', 'customer_id'),
        ('dim_product', 'product_key'), ('dim_product', 'stock_code'),
        ('fact_sales', 'sales_key'),
        ('fact_invoice_fees', 'fee_key'),
        ('fact_inventory_adjustments', 'adj_key')
) AS checked(table_name, column_name)
LEFT JOIN (
    SELECT table_name, column_name, count(value) AS copies
    FROM candidate_cells
    GROUP BY table_name, column_name, value
) USING (table_name, column_name)
GROUP BY table_name, column_name
