WITH entries AS (
    SELECT
        date_key,
        total_amount,
        CASE
            WHEN fact_table = 'fact_inventory_adjustments' THEN 'Write-off'
            WHEN fact_table = 'fact_sales' OR kind IN ('Shipping', 'Discount', 'Sample') THEN kind
            ELSE 'Other fee'
        END AS step
    FROM stored_facts
    LEFT JOIN stored_products USING (product_key)
    WHERE fact_table <> 'fact_sales' OR stock_code IS DISTINCT FROM 'B'
)
SELECT
    year,
    month,
    sum(if(step = 'Sale', total_amount, 0)) AS gross_sales,
    sum(if(step = 'Return', total_amount, 0)) AS returned_sales,
    sum(if(step = 'Shipping', total_amount, 0)) AS shipping,
    sum(if(step = 'Discount', total_amount, 0)) AS discounts,
    sum(if(step = 'Sample', total_amount, 0)) AS samples,
    sum(if(step = 'Other fee', total_amount, 0)) AS financial_fees,
    sum(if(step = 'Write-off', total_amount, 0)) AS write_offs,
    gross_sales + returned_sales + shipping + discounts + samples + financial_fees + write_offs
        AS net_revenue
FROM stored_dates
LEFT JOIN entries USING (date_key)
GROUP BY year, month
