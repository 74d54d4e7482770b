WITH RECURSIVE common AS MATERIALIZED (
    SELECT * FROM basket_items WHERE product_baskets >= greatest(10, all_baskets / 1000)
),
contained AS (
    SELECT invoice_no, all_baskets, [product_key] AS product_keys FROM common
    UNION ALL
    SELECT invoice_no, item.all_baskets, list_append(product_keys, product_key) AS longer
    FROM contained
    JOIN common AS item USING (invoice_no)
    WHERE len(product_keys) < 4 AND product_key > product_keys[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(10, item.all_baskets / 1000)
)
SELECT
    product_keys,
    len(product_keys)::INT AS set_size,
    count(*) AS baskets,
    baskets / all_baskets AS support
FROM contained
WHERE set_size > 1
GROUP BY product_keys, all_baskets
