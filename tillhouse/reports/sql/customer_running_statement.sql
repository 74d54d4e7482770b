SELECT
    fact_table, fact_key, customer_key, date_key, invoice_no, total_amount,
    row_number() OVER in_time AS line_no,
    sum(total_amount) OVER in_time AS running_amount
FROM stored_facts
WHERE fact_table <> 'fact_inventory_adjustments'
WINDOW in_time AS (
    PARTITION BY customer_key ORDER BY date_key, time_key, invoice_no, fact_table DESC, fact_key
)
