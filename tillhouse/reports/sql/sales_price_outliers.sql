SELECT
    sales_key,
    product_key,
    unit_price,
    median_price,
    if(unit_price > median_price, 'high', 'low') AS direction,
    (quantity * (unit_price - median_price)::DECIMAL(20, 3))::DECIMAL(38, 3) AS excess_amount
FROM stored_sales
JOIN (
    SELECT product_key, median(unit_price::DECIMAL(11, 3)) AS median_price
    FROM stored_sales
    GROUP BY product_key
    HAVING count(*) >= 5 AND median_price > 0
) USING (product_key)
WHERE unit_price >= 5 * median_price OR 5 * unit_price <= median_price
