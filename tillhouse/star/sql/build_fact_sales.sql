SELECT
    fact_key AS sales_key, * EXCLUDE (fact_table, fact_key, kind), kind = 'Return' AS is_cancelled
FROM refreshed_facts
WHERE fact_table = 'fact_sales'
