WITH judged AS (
    SELECT
        *,
        CASE
            WHEN sales_key IS NULL OR invoice_no IS NULL OR customer_key IS NULL
                OR product_key IS NULL OR date_key IS NULL OR time_key IS NULL
                OR country_key IS NULL OR quantity IS NULL OR unit_price IS NULL
                OR total_amount IS NULL OR is_cancelled IS NULL THEN 'null_value'
            WHEN length(invoice_no) > 50 OR quantity NOT BETWEEN -2147483648 AND 2147483647
                OR abs(unit_price) >= 99999999.995
                OR abs(total_amount) >= 9999999999.995 THEN 'out_of_domain'
            WHEN copies > 1 OR sales_key IN (SELECT sales_key FROM stored_sales) THEN 'repeated_key'
            WHEN customer_key NOT IN (SELECT customer_key FROM stored_customers)
                OR product_key NOT IN (SELECT product_key FROM stored_products)
                OR date_key NOT IN (SELECT date_key FROM stored_dates)
                OR country_key NOT IN (SELECT country_key FROM stored_countries)
                OR time_key NOT BETWEEN 0 AND 23 THEN 'orphan'
            ELSE 'loaded'
        END AS outcome
    FROM (SELECT *, count(*) OVER (PARTITION BY sales_key) AS copies FROM staged_sales)
)
SELECT
    sales_key, invoice_no, product_key, outcome,
    CASE WHEN outcome = 'loaded' THEN round(unit_price, 2)::DECIMAL(10, 2) END AS loaded_price,
    CASE WHEN outcome = 'loaded' THEN round(total_amount, 2)::DECIMAL(12, 2) END AS loaded_amount
FROM judged
