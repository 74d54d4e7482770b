SELECT
    product_key,
    stock_code,
    sum(if(NOT is_cancelled AND quantity > 0, quantity, 0))::BIGINT AS sold_units,
    -sum(if(is_cancelled AND quantity < 0, quantity, 0))::BIGINT AS returned_units,
    -sum(if(adjustment_type IN ('Damaged', 'Lost', 'Destroyed'), least(quantity, 0), 0))::BIGINT
        AS lost_units,
    returned_units / nullif(sold_units, 0) AS return_rate,
    lost_units / nullif(sold_units, 0) AS loss_rate
FROM (SELECT * FROM stored_sales UNION ALL BY NAME SELECT * FROM stored_adjustments)
JOIN stored_products USING (product_key)
GROUP BY product_key, stock_code
