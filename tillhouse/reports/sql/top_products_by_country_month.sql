SELECT
    country_name, year, month,
    row_number() OVER (
        PARTITION BY country_name, year, month ORDER BY sum(total_amount) DESC, stock_code
    )::INT AS place,
    stock_code,
    description,
    sum(quantity)::BIGINT AS net_quantity,
    sum(total_amount) AS net_amount
FROM stored_sales
JOIN stored_dates USING (date_key)
JOIN stored_countries USING (country_key)
JOIN stocked_products USING (product_key)
GROUP BY country_name, year, month, stock_code, description
QUALIFY place <= 10
