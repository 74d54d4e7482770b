SELECT
    *,
    count(*) OVER (PARTITION BY product_key) AS product_baskets,
    (SELECT count(DISTINCT invoice_no) FROM purchase_rows) AS all_baskets
FROM (SELECT DISTINCT invoice_no, product_key FROM purchase_rows)
