SELECT
    *,
    units_back + units_adjusted - units_out AS net_movement,
    (sum(net_movement) OVER (PARTITION BY product_key ORDER BY date_key))::BIGINT
        AS running_movement
FROM (
    SELECT
        product_key,
        date_key,
        sum(if(adj_key IS NULL AND quantity > 0, quantity, 0))::BIGINT AS units_out,
        -sum(if(adj_key IS NULL AND quantity < 0, quantity, 0))::BIGINT AS units_back,
        sum(if(adj_key IS NULL, 0, quantity))::BIGINT AS units_adjusted
    FROM (SELECT * FROM stored_sales UNION ALL BY NAME SELECT * FROM stored_adjustments)
    SEMI JOIN stocked_products USING (product_key)
    GROUP BY product_key, date_key
)
