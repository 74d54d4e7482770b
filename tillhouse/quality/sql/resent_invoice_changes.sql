WITH stored AS (
    SELECT
        invoice_no, stock_code,
        sum(quantity)::BIGINT AS old_quantity, sum(total_amount) AS old_amount
    FROM stored_sales
    JOIN stored_products USING (product_key)
    SEMI JOIN accepted_lines USING (invoice_no)
    GROUP BY invoice_no, stock_code
),
resent AS (
    SELECT
        invoice_no, stock_code,
        sum(quantity)::BIGINT AS new_quantity, sum(total_amount) AS new_amount
    FROM routed_lines
    SEMI JOIN stored_sales USING (invoice_no)
    WHERE fact_table = 'fact_sales'
    GROUP BY invoice_no, stock_code
)
SELECT
    invoice_no, stock_code, old_quantity, new_quantity, old_amount, new_amount,
    CASE
        WHEN old_amount IS NULL THEN 'added'
        WHEN new_amount IS NULL THEN 'removed'
        WHEN (old_quantity, old_amount) = (new_quantity, new_amount) THEN 'same'
        ELSE 'changed'
    END AS change_type
FROM stored
FULL JOIN resent USING (invoice_no, stock_code)
