-- Each line once per fact that may take it; a sale still needs a physical product.
WITH offers AS (
    SELECT *, 'fact_sales' AS fact_table, if(is_cancelled, 'Return', 'Sale') AS kind
    FROM accepted_lines
    WHERE unit_price > 0
    UNION ALL
    SELECT
        * REPLACE (if(stock_code = 'D', -abs(quantity), quantity) AS quantity),
        'fact_invoice_fees',
        CASE
            WHEN stock_code IN ('POST', 'DOT', 'C2') THEN 'Shipping'
            WHEN stock_code = 'D' THEN 'Discount'
            WHEN stock_code = 'S' THEN 'Sample'
            ELSE 'Financial Fee'
        END
    FROM accepted_lines
    WHERE is_service
    UNION ALL
    SELECT
        *,
        'fact_inventory_adjustments',
        CASE
            WHEN stock_code = 'B' THEN 'Bad Debt Write-off'
            WHEN contains(description, 'DAMAGE') THEN 'Damaged'
            WHEN contains(description, 'LOST') THEN 'Lost'
            WHEN contains(description, 'FOUND') THEN 'Found'
            WHEN contains(description, 'DESTROYED') THEN 'Destroyed'
            WHEN contains(description, 'CHECK') THEN 'Stock Check'
            ELSE 'Warehouse Adjustment'
        END
    FROM accepted_lines
    WHERE is_adjustment
)
SELECT * REPLACE (
    round(unit_price, 2)::DECIMAL(10, 2) AS unit_price,
    round(quantity * unit_price::DECIMAL(28, 4), 2)::DECIMAL(12, 2) AS total_amount
)
FROM offers
