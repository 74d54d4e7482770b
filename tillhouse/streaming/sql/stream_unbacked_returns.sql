WITH known AS (SELECT * FROM accepted_lines WHERE is_sale AND customer_id <> '-1')
SELECT
    back.src_row,
    back.customer_id,
    back.stock_code,
    -back.quantity::BIGINT AS returned_units,
    coalesce(sum(purchase.quantity), 0)::BIGINT AS bought_units,
    bought_units >= returned_units AS is_backed
FROM known AS back
LEFT JOIN known AS purchase
    ON purchase.customer_id = back.customer_id
    AND purchase.stock_code = back.stock_code
    AND purchase.quantity > 0
    AND NOT purchase.is_cancelled
    AND purchase.invoice_ts BETWEEN back.invoice_ts - INTERVAL 30 DAY AND back.invoice_ts
WHERE back.is_cancelled AND back.quantity < 0
GROUP BY back.src_row, back.customer_id, back.stock_code, back.quantity
