-- Every cell of the stored tables with the staged rows appended, as text.
-- A table without rows has no cells, so the checks built on this leave it out.
SELECT 'dim_date' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_dates)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_country' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_countries)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_customer' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_product' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_product' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_sales' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_sales' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_invoice_fees' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_fees)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_inventory_adjustments' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_adjustments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
