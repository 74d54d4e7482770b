WITH members AS (
    SELECT 'dim_date' AS dimension, date_key AS member_key FROM stored_dates
    UNION ALL SELECT 'dim_country', country_key FROM stored_countries
    UNION ALL SELECT 'dim_customer', customer_key FROM stored_customers
    UNION ALL SELECT 'dim_product', product_key FROM stored_products
),
uses AS (
    SELECT
        fact_table,
        unnest(['dim_date', 'dim_country', 'dim_customer', 'dim_product']) AS dimension,
        unnest([date_key, country_key, customer_key, product_key]) AS member_key
    FROM stored_facts
)
SELECT
    dimension,
    member_key,
    count(*) FILTER (fact_table = 'fact_sales') AS sales_refs,
    count(*) FILTER (fact_table = 'fact_invoice_fees') AS fee_refs,
    count(*) FILTER (fact_table = 'fact_inventory_adjustments') AS adjustment_refs,
    count(fact_table) = 0 AS is_deleted
FROM members
LEFT JOIN uses USING (dimension, member_key)
GROUP BY dimension, member_key
