-- The export's fact rows, keyed and routed by the merged dimensions.
SELECT
    fact_table,
    row_number() OVER (PARTITION BY fact_table ORDER BY src_row) AS fact_key,
    invoice_no,
    CASE WHEN fact_table <> 'fact_inventory_adjustments' THEN customer_key END AS customer_key,
    product_key,
    date_key,
    time_key,
    CASE WHEN fact_table <> 'fact_inventory_adjustments' THEN country_key END AS country_key,
    quantity, unit_price, total_amount, kind
FROM fact_candidates
JOIN merge_dim_country USING (country_name)
JOIN merge_dim_customer USING (customer_id)
JOIN merge_dim_product USING (stock_code)
WHERE fact_table <> 'fact_sales' OR is_physical
