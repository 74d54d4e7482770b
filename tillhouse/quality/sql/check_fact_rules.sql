WITH checked(table_name, rule) AS (
    SELECT fact_table, 'amount_fits_price' FROM fact_names
    UNION ALL
    VALUES
        ('fact_sales', 'price_not_negative'),
        ('fact_sales', 'product_is_physical'),
        ('fact_sales', 'cancelled_as_numbered'),
        ('fact_invoice_fees', 'type_fits_code'),
        ('fact_invoice_fees', 'discount_not_positive'),
        ('fact_inventory_adjustments', 'type_fits_code'),
        ('fact_inventory_adjustments', 'free_or_bad_debt')
),
broken AS (
    SELECT table_name, rule, fact_key, total_amount
    FROM stored_facts
    JOIN checked ON table_name = fact_table
    LEFT JOIN stored_products USING (product_key)
    WHERE CASE
        WHEN rule = 'amount_fits_price'
            THEN 200 * abs(total_amount - quantity * unit_price::DECIMAL(24, 2))
                > abs(quantity::BIGINT) + 1
        WHEN rule = 'price_not_negative' THEN unit_price < 0
        WHEN rule = 'product_is_physical' THEN NOT is_physical
        WHEN rule = 'cancelled_as_numbered' THEN (kind = 'Return') <> (invoice_no LIKE 'C%')
        WHEN rule = 'discount_not_positive' THEN stock_code = 'D' AND quantity > 0
        WHEN rule = 'free_or_bad_debt' THEN unit_price <> 0 AND stock_code <> 'B'
        WHEN fact_table = 'fact_inventory_adjustments'
            THEN (kind = 'Bad Debt Write-off') <> (stock_code = 'B')
        WHEN kind = 'Shipping' THEN stock_code NOT IN ('POST', 'DOT', 'C2')
        WHEN kind = 'Discount' THEN stock_code <> 'D'
        WHEN kind = 'Sample' THEN stock_code <> 'S'
        WHEN kind = 'Financial Fee'
            THEN stock_code NOT IN ('M', 'm', 'BANK CHARGES', 'AMAZONFEE', 'CRUK')
        ELSE stock_code IS NOT NULL
    END
)
SELECT
    table_name,
    rule,
    count(fact_key) AS violations,
    coalesce(sum(total_amount), 0) AS amount,
    min(fact_key) AS first_key
FROM checked
LEFT JOIN broken USING (table_name, rule)
GROUP BY table_name, rule
