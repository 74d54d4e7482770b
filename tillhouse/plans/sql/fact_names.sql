SELECT unnest(['fact_sales', 'fact_invoice_fees', 'fact_inventory_adjustments']) AS fact_table
