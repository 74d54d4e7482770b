-- The rows of all three stored facts in one shape.
SELECT
    'fact_sales' AS fact_table,
    sales_key AS fact_key,
    * EXCLUDE (sales_key, is_cancelled),
    if(is_cancelled, 'Return', 'Sale') AS kind
FROM stored_sales
UNION ALL BY NAME
SELECT 'fact_invoice_fees' AS fact_table, * RENAME (fee_key AS fact_key, fee_type AS kind)
FROM stored_fees
UNION ALL BY NAME
SELECT
    'fact_inventory_adjustments' AS fact_table,
    * RENAME (adj_key AS fact_key, adjustment_type AS kind)
FROM stored_adjustments
