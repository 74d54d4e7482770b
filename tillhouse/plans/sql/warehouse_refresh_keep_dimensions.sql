WITH table_rows AS (
    SELECT 'dim_date' AS table_name, date_key AS pk, is_new FROM merge_dim_date
    UNION ALL BY NAME
    SELECT 'dim_time' AS table_name, time_key AS pk, true AS is_new FROM day_parts
    UNION ALL BY NAME
    SELECT 'dim_country' AS table_name, country_key AS pk, is_new FROM merge_dim_country
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, customer_key AS pk, * FROM merge_dim_customer
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, product_key AS pk, * FROM merge_dim_product
    UNION ALL BY NAME
    SELECT fact_table AS table_name, fact_key AS pk, true AS is_new, * FROM merged_facts
    UNION ALL BY NAME
    SELECT fact_table AS table_name, false AS is_new FROM stored_facts
    UNION ALL BY NAME
    SELECT fact_table AS table_name FROM fact_names
    UNION ALL BY NAME
    SELECT unnest(['dim_date', 'dim_country', 'dim_customer', 'dim_product']) AS table_name
)
SELECT
    table_name,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_inserted,
    count(pk) AS rows_after,
    max(pk) AS max_key,
    sum(product_key)::DECIMAL(38, 0) AS product_key_sum,
    sum(customer_key)::DECIMAL(38, 0) AS customer_key_sum,
    sum(total_amount) AS amount_sum
FROM table_rows
GROUP BY table_name
