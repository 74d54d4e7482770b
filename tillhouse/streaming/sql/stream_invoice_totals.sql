SELECT
    invoice_no,
    arg_min(customer_id, src_row) AS customer_id,
    arg_min(country_name, src_row) AS country_name,
    max(invoice_ts) AS last_ts,
    count(*) FILTER (is_sale) AS sales_lines,
    count(*) FILTER (is_service) AS fee_lines,
    sum(if(is_sale, total_amount, 0)) AS goods_amount,
    sum(if(is_service, total_amount, 0)) AS fee_amount
FROM routed_lines
WHERE fact_table <> 'fact_inventory_adjustments'
GROUP BY invoice_no
