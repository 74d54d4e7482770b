SELECT
    fact_key AS adj_key, invoice_no, product_key, date_key, time_key, quantity, unit_price,
    total_amount, kind AS adjustment_type
FROM refreshed_facts
WHERE fact_table = 'fact_inventory_adjustments'
