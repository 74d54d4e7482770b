SELECT
    invoice_no,
    min(date_key) AS date_key,
    count(sales_key) AS sales_lines,
    count(fee_key) AS fee_lines,
    count(DISTINCT product_key) FILTER (fee_key IS NULL) AS products,
    sum(if(fee_key IS NULL, total_amount, 0)) AS goods_amount,
    sum(if(fee_type = 'Shipping', total_amount, 0)) AS shipping,
    sum(if(fee_type = 'Discount', total_amount, 0)) AS discounts,
    sum(if(fee_type NOT IN ('Shipping', 'Discount'), total_amount, 0)) AS other_fees,
    goods_amount + shipping + discounts + other_fees AS invoice_amount
FROM (SELECT * FROM stored_sales UNION ALL BY NAME SELECT * FROM stored_fees)
GROUP BY invoice_no
