SELECT
    product_key,
    date_key // 100 AS year_month,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity_sum,
    sum(total_amount) AS amount_sum
FROM upsert_facts_by_invoice
WHERE fact_table = 'fact_sales'
GROUP BY product_key, year_month
