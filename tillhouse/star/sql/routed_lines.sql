-- Each line once per fact that takes it, where only service codes are not physical.
SELECT * FROM fact_candidates WHERE fact_table <> 'fact_sales' OR is_sale
