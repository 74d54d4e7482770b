SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS pair_baskets,
    a.product_baskets AS baskets_a,
    b.product_baskets AS baskets_b,
    pair_baskets / baskets_a AS confidence_ab,
    pair_baskets / baskets_b AS confidence_ba,
    pair_baskets * a.all_baskets / (baskets_a * baskets_b) AS lift
FROM basket_items AS a
JOIN basket_items AS b ON a.invoice_no = b.invoice_no AND a.product_key < b.product_key
GROUP BY product_a, product_b, baskets_a, baskets_b, a.all_baskets
HAVING pair_baskets >= 3
