WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        sum(greatest(net_amount, 0)) OVER best_first AS running_amount,
        sum(greatest(net_amount, 0)) OVER () AS total
    FROM (
        SELECT product_key, stock_code, coalesce(sum(total_amount), 0) AS net_amount
        FROM stocked_products
        LEFT JOIN stored_sales USING (product_key)
        GROUP BY product_key, stock_code
    )
    WINDOW best_first AS (ORDER BY net_amount DESC, stock_code)
)
SELECT
    * EXCLUDE total,
    CASE
        WHEN (running_amount - greatest(net_amount, 0)) * 100 < total * 80 THEN 'A'
        WHEN (running_amount - greatest(net_amount, 0)) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
