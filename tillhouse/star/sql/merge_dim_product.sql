SELECT *, false AS is_new FROM stored_products
UNION ALL
SELECT
    (SELECT coalesce(max(product_key), 0) FROM stored_products)
        + row_number() OVER (ORDER BY product_key),
    * EXCLUDE product_key,
    true
FROM build_dim_product
ANTI JOIN stored_products USING (stock_code)
